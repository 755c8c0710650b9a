"""Jobs: each binds table readers to operators and can run from the command line."""
