"""Inputs and outputs: declared table schemas, feed parsing, generators and sinks."""
