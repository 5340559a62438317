"""A small template language, compiled to Python closures.

Templates know ``{{ expression }}``, ``{% for x in xs %}``, ``{% if %} {% elif %} {% else %}`` and
``{% generation %}``, which marks text that a model learns to produce.  Expressions have names, constants,
attributes and items of mappings, comparisons, ``and or not``, ``+``, ``a if c else b`` and filters
(``value | escape``).  Nothing else compiles, so a template can neither call functions nor reach Python objects.
Parts without names are computed when the template is compiled.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterable, Iterator
from typing import Any

Piece = tuple[str, bool]  # text, and whether a model is to produce it
Render = Callable[[dict], Iterator[Piece]]
_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_COMPARE = {ast.Eq: operator.eq, ast.NotEq: operator.ne, ast.Lt: operator.lt, ast.LtE: operator.le, ast.Gt: operator.gt, ast.GtE: operator.ge,
            ast.In: lambda a, b: a in b, ast.NotIn: lambda a, b: a not in b}


class TemplateError(ValueError):
    """The template uses something the language does not have."""


def _expression(node: ast.AST, filters: dict[str, Callable]) -> tuple[Callable[[dict], Any], bool]:
    """A closure for an expression, and whether its value is constant."""

    def both(parts: list[ast.AST], combine: Callable) -> tuple[Callable, bool]:
        compiled = [_expression(p, filters) for p in parts]
        functions, constant = [f for f, _ in compiled], all(c for _, c in compiled)
        if constant:
            value = combine({}, *functions)
            return (lambda scope: value), True
        return (lambda scope: combine(scope, *functions)), False

    match node:
        case ast.Constant(value=value) if isinstance(value, (str, int, float, bool, type(None))):
            return (lambda scope: value), True
        case ast.Name(id=name):
            return (lambda scope: scope.get(name)), False
        case ast.Attribute(value=value, attr=name):
            return both([value, ast.Constant(name)], lambda s, a, k: _item(a(s), k(s)))
        case ast.Subscript(value=value, slice=key):
            return both([value, key], lambda s, a, k: _item(a(s), k(s)))
        case ast.BinOp(left=value, op=ast.BitOr(), right=ast.Name(id=name)) if name in filters:
            return both([value], lambda s, a: filters[name](a(s)))
        case ast.BinOp(left=a, op=ast.Add(), right=b):
            return both([a, b], lambda s, x, y: x(s) + y(s))
        case ast.UnaryOp(op=ast.Not(), operand=value):
            return both([value], lambda s, a: not a(s))
        case ast.BoolOp(op=op, values=values):
            pick = all if isinstance(op, ast.And) else any
            return both(values, lambda s, *parts: pick(p(s) for p in parts))
        case ast.Compare(left=a, ops=[op], comparators=[b]) if type(op) in _COMPARE:
            return both([a, b], lambda s, x, y: _COMPARE[type(op)](x(s), y(s)))
        case ast.IfExp(test=test, body=a, orelse=b):
            return both([test, a, b], lambda s, t, x, y: x(s) if t(s) else y(s))
    raise TemplateError(f"not part of the template language: {ast.unparse(node)}")


def _item(value: Any, key: Any) -> Any:
    if isinstance(value, dict):
        return value.get(key)
    if isinstance(value, (list, tuple)) and isinstance(key, int):
        return value[key] if -len(value) <= key < len(value) else None
    raise TemplateError(f"{key!r} is not an item of a mapping or list")


def compile_template(source: str, filters: dict[str, Callable[[Any], str]] | None = None) -> Render:
    """Compile a template to a function that yields its text piece by piece for a dictionary of names."""
    filters, parts, at = filters or {}, [], 0
    for tag in _TAG.finditer(source):
        parts += [("text", source[at:tag.start()]), ("value", tag[1].strip()) if tag[1] is not None else ("tag", tag[2].strip())]
        at = tag.end()
    parts = [p for p in [*parts, ("text", source[at:])] if p != ("text", "")][::-1]

    def expression(text: str) -> tuple[Callable[[dict], Any], bool]:
        try:
            return _expression(ast.parse(text, mode="eval").body, filters)
        except SyntaxError as error:
            raise TemplateError(f"cannot read {text!r}") from error

    def block(until: tuple[str, ...], learned: bool) -> tuple[Render, str]:
        """Nodes up to one of the closing tags, and that tag."""
        nodes: list[Render | str] = []
        while parts:
            kind, text = parts.pop()
            word, _, rest = text.partition(" ")
            if kind == "tag" and word in until:
                return _sequence(nodes, learned), text
            if kind == "text":
                nodes.append(text)
            elif kind == "value":
                value, constant = expression(text)
                nodes.append(_text(value({})) if constant else (lambda s, value=value: iter([(_text(value(s)), learned)])))
            elif word == "generation":
                nodes.append(block(("endgeneration",), True)[0])
            elif word == "for":
                name, _, items = rest.partition(" in ")
                body, _ = block(("endfor",), learned)
                nodes.append(_loop(name.strip(), expression(items)[0], body))
            elif word == "if":
                branches, tag = [], text
                while tag.partition(" ")[0] in ("if", "elif"):
                    test, constant = expression(tag.partition(" ")[2])
                    body, tag = block(("elif", "else", "endif"), learned)
                    if not constant or test({}):
                        branches.append((test, body))
                if tag == "else":
                    branches.append((lambda s: True, block(("endif",), learned)[0]))
                nodes.append(lambda s, branches=branches: next((body(s) for test, body in branches if test(s)), iter(())))
            else:
                raise TemplateError(f"unknown or misplaced tag {text!r}")
        if until:
            raise TemplateError(f"{until[-1]} is missing")
        return _sequence(nodes, learned), ""

    return block((), False)[0]


def _text(value: Any) -> str:
    return "" if value is None else str(value)


def _sequence(nodes: list[Render | str], learned: bool) -> Render:
    joined: list[Render | str] = []
    for node in nodes:
        if isinstance(node, str) and joined and isinstance(joined[-1], str):
            joined[-1] += node
        else:
            joined.append(node)

    def render(scope: dict) -> Iterator[Piece]:
        for node in joined:
            if isinstance(node, str):
                yield node, learned
            else:
                yield from node(scope)
    return render


def _loop(name: str, items: Callable[[dict], Iterable], body: Render) -> Render:
    def render(scope: dict) -> Iterator[Piece]:
        for n, item in enumerate(items(scope) or ()):
            yield from body({**scope, name: item, "loop": {"index0": n, "index": n + 1, "first": n == 0}})
    return render
