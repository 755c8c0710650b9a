"""A small sandboxed template language for chat texts, compiled to Python closures.

``{{ expression }}`` writes a value, ``{% for x in xs %}``, ``{% if %}``,
``{% elif %}``, ``{% else %}`` steer, and ``{% generation %}`` marks what a
model learns to write.  Expressions know names, fields, comparisons, ``and``,
``or``, ``not``, ``+`` and the functions given to the compiler; nothing else is
reachable.  Constant parts are worked out once, when the template is compiled.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Mapping
from typing import Any, NamedTuple

TAG = re.compile(r"({{.*?}}|{%.*?%})", re.S)
COMPARE = {ast.Eq: operator.eq, ast.NotEq: operator.ne, ast.In: lambda a, b: a in b}


class TemplateError(ValueError):
    """The template can't be parsed, or uses something that the sandbox lacks."""


class Node(NamedTuple):
    """A step of a template: its kind, its own value and the steps inside it."""

    kind: str
    value: Any = None
    body: tuple = ()
    other: tuple = ()


class Output:
    """Text written so far, and the spans of it that a model learns."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.length = 0
        self.spans: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


Value = Callable[[Mapping[str, Any]], Any]
Step = Callable[[dict[str, Any], Output], None]


def parse(source: str) -> tuple[Node, ...]:
    """The syntax tree of a template."""
    parts = TAG.split(source)
    body, at, end = _parse_body(parts, 0)
    if end:
        raise TemplateError(f"nothing to end with {end!r}")
    return body


def _parse_body(parts: list[str], at: int) -> tuple[tuple[Node, ...], int, str]:
    """Steps up to a tag that ends or continues the block around them, and that tag."""
    body: list[Node] = []
    while at < len(parts):
        part = parts[at]
        at += 1
        if part.startswith("{{"):
            body.append(Node("write", _expression(part[2:-2])))
        elif part.startswith("{%"):
            tag = part[2:-2].strip()
            word, _, rest = tag.partition(" ")
            if word in ("endfor", "endif", "endgeneration", "elif", "else"):
                return tuple(body), at, tag
            node, at = _parse_block(word, rest, parts, at)
            body.append(node)
        elif part:
            body.append(Node("text", part))
    return tuple(body), at, ""


def _parse_block(word: str, rest: str, parts: list[str], at: int) -> tuple[Node, int]:
    inside, at, end = _parse_body(parts, at)
    if word == "for":
        name, found, items = rest.partition(" in ")
        if not found or not name.strip().isidentifier() or end != "endfor":
            raise TemplateError(f"a loop reads 'for name in items' up to endfor, got {rest!r}")
        return Node("for", (name.strip(), _expression(items)), inside), at
    if word == "generation" and end == "endgeneration":
        return Node("generation", None, inside), at
    if word != "if":
        raise TemplateError(f"unknown or unfinished block {word!r}")
    other: tuple[Node, ...] = ()
    if end.startswith("elif "):
        node, at = _parse_block("if", end[5:], parts, at)
        return Node("if", _expression(rest), inside, (node,)), at
    if end == "else":
        other, at, end = _parse_body(parts, at)
    if end != "endif":
        raise TemplateError("an if without endif")
    return Node("if", _expression(rest), inside, other), at


def _expression(source: str) -> ast.expr:
    try:
        return ast.parse(source.strip(), mode="eval").body
    except SyntaxError as error:
        raise TemplateError(f"bad expression {source!r}") from error


def _value(node: ast.expr, functions: Mapping[str, Callable]) -> tuple[Value, bool]:
    """A closure for an expression, and whether it is constant."""
    if isinstance(node, ast.Constant):
        return (lambda env, v=node.value: v), True
    if isinstance(node, ast.Name):
        return (lambda env, k=node.id: env[k]), False
    if isinstance(node, ast.Attribute):
        base, _ = _value(node.value, functions)
        return (lambda env, k=node.attr: base(env)[k]), False
    inner: list[ast.expr]
    if isinstance(node, ast.BoolOp):
        inner, both = node.values, isinstance(node.op, ast.And)
        apply = lambda *args: next((a for a in args if bool(a) != both), args[-1])
    elif isinstance(node, ast.UnaryOp) and isinstance(node.op, ast.Not):
        inner, apply = [node.operand], operator.not_
    elif isinstance(node, ast.BinOp) and isinstance(node.op, ast.Add):
        inner, apply = [node.left, node.right], operator.add
    elif isinstance(node, ast.Compare) and len(node.ops) == 1 and type(node.ops[0]) in COMPARE:
        inner, apply = [node.left, node.comparators[0]], COMPARE[type(node.ops[0])]
    elif isinstance(node, ast.Call) and isinstance(node.func, ast.Name) and node.func.id in functions and not node.keywords:
        inner, apply = node.args, functions[node.func.id]
    else:
        raise TemplateError(f"the sandbox has no {ast.unparse(node)!r}")
    made = [_value(x, functions) for x in inner]
    if all(constant for _, constant in made):
        folded = apply(*[f({}) for f, _ in made])
        return (lambda env: folded), True
    calls = [f for f, _ in made]
    return (lambda env: apply(*[f(env) for f in calls])), False


def _steps(nodes: tuple[Node, ...], functions: Mapping[str, Callable]) -> Step:
    """A closure that runs ``nodes`` in order; neighbouring constant texts are one write."""
    steps: list[Step | str] = []
    for node in nodes:
        step: Step | str
        if node.kind == "text":
            step = node.value
        elif node.kind == "write":
            value, constant = _value(node.value, functions)
            step = str(value({})) if constant else _write(value)
        elif node.kind == "for":
            step = _loop(node.value[0], _value(node.value[1], functions)[0], _steps(node.body, functions))
        elif node.kind == "generation":
            step = _generation(_steps(node.body, functions))
        else:
            test, constant = _value(node.value, functions)
            yes, no = _steps(node.body, functions), _steps(node.other, functions)
            step = (yes if test({}) else no) if constant else _choice(test, yes, no)
        if isinstance(step, str) and steps and isinstance(steps[-1], str):
            steps[-1] += step
        else:
            steps.append(step)
    run = [_text(s) if isinstance(s, str) else s for s in steps]

    def all_steps(env: dict[str, Any], out: Output) -> None:
        for step in run:
            step(env, out)

    return run[0] if len(run) == 1 else all_steps


def _text(text: str) -> Step:
    return lambda env, out: out.write(text)


def _write(value: Value) -> Step:
    return lambda env, out: out.write(str(value(env)))


def _choice(test: Value, yes: Step, no: Step) -> Step:
    return lambda env, out: (yes if test(env) else no)(env, out)


def _loop(name: str, items: Value, body: Step) -> Step:
    def loop(env: dict[str, Any], out: Output) -> None:
        for item in items(env):
            body(env | {name: item}, out)

    return loop


def _generation(body: Step) -> Step:
    def generation(env: dict[str, Any], out: Output) -> None:
        start = out.length
        body(env, out)
        if out.length > start:
            out.spans.append((start, out.length))

    return generation


def compile_template(source: str, functions: Mapping[str, Callable] | None = None) -> Callable[..., tuple[str, list[tuple[int, int]]]]:
    """A function that renders the template with the values given by name.

    It returns the text and the (start, end) spans of the generated parts.
    """
    run = _steps(parse(source), functions or {})

    def render(**values: Any) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        run(values, out)
        return "".join(out.parts), out.spans

    return render
