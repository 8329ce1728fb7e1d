"""A small template language for chat formats, compiled to Python closures.

    {{ expression }}                          prints a value
    {% for message in messages %} ... {% endfor %}
    {% if expression %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}  marks text that a model learns

Expressions have string literals, names, fields (``message.role``), ``+``,
``==``, ``!=``, ``and``, ``or``, ``not``, brackets and the filter ``| line``.
There are no calls, indexes or other attributes, so a template can reach
nothing but the values given to it. Printed values that don't come from the
template itself are escaped: after that they hold no ``<|``, so no text can
pose as a control string. ``unescape`` restores them exactly.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

Piece = tuple[str, bool]  # text, and whether a model learns it
Render = Callable[[dict], Iterator[Piece]]

_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_TOKEN = re.compile(r"\s*(?:('(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\")|(\w+)|(==|!=|[+().|]))")
_ESCAPES = {"\\n": "\n", "\\t": "\t", "\\\\": "\\", "\\'": "'", '\\"': '"'}


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def one_line(text: str) -> str:
    return text.replace("\\", "\\\\").replace("\n", "\\n")


def undo_one_line(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text)


class _Parser:
    """Recursive descent over the tags; nodes are tuples that start with their kind."""

    def __init__(self, source: str) -> None:
        self.parts: list[tuple[str, str]] = []
        at = 0
        for m in _TAG.finditer(source):
            self.parts += [("text", source[at:m.start()]),
                           ("print", m[1]) if m[1] is not None else ("tag", m[2].strip())]
            at = m.end()
        self.parts.append(("text", source[at:]))
        self.parts.reverse()

    def block(self, *ends: str) -> tuple[list[tuple], str]:
        nodes: list[tuple] = []
        while self.parts:
            kind, body = self.parts.pop()
            if kind == "text":
                nodes.append(("const", body))
            elif kind == "print":
                nodes.append(("print", self.expression(body)))
            elif body in ends:
                return nodes, body
            else:
                nodes.append(self.tag(body))
        if ends:
            raise ValueError(f"missing {{% {ends[-1]} %}}")
        return nodes, ""

    def tag(self, body: str) -> tuple:
        if m := re.fullmatch(r"for (\w+) in (\w+)", body):
            return "for", m[1], m[2], self.block("endfor")[0]
        if body.startswith("if "):
            test = self.expression(body[3:])
            yes, end = self.block("else", "endif")
            return "if", test, yes, self.block("endif")[0] if end == "else" else []
        if body == "generation":
            return "generation", self.block("endgeneration")[0]
        raise ValueError(f"unknown tag {{% {body} %}}")

    def expression(self, source: str) -> tuple:
        self.tokens: list[tuple[str, str]] = []
        at, source = 0, source.rstrip()
        while at < len(source):
            if not (m := _TOKEN.match(source, at)):
                raise ValueError(f"can't read {source[at:]!r}")
            self.tokens.append(("string", m[1]) if m[1] else ("name", m[2]) if m[2] else ("sign", m[3]))
            at = m.end()
        self.tokens.reverse()
        node = self.either()
        if self.tokens:
            raise ValueError(f"unexpected {self.tokens[-1][1]!r}")
        return node

    def took(self, *values: str) -> str:
        if self.tokens and self.tokens[-1][0] != "string" and self.tokens[-1][1] in values:
            return self.tokens.pop()[1]
        return ""

    def either(self) -> tuple:
        node = self.both()
        while self.took("or"):
            node = ("or", node, self.both())
        return node

    def both(self) -> tuple:
        node = self.negation()
        while self.took("and"):
            node = ("and", node, self.negation())
        return node

    def negation(self) -> tuple:
        return ("not", self.negation()) if self.took("not") else self.comparison()

    def comparison(self) -> tuple:
        node = self.joined()
        sign = self.took("==", "!=")
        return (sign, node, self.joined()) if sign else node

    def joined(self) -> tuple:
        node = self.atom()
        while self.took("+"):
            node = ("+", node, self.atom())
        return node

    def atom(self) -> tuple:
        if self.took("("):
            node = self.either()
            if not self.took(")"):
                raise ValueError("missing )")
        elif not self.tokens or self.tokens[-1][0] == "sign":
            raise ValueError("a value is missing")
        else:
            kind, value = self.tokens.pop()
            node = ("const", re.sub(r"\\.", lambda m: _ESCAPES.get(m[0], m[0]), value[1:-1])) \
                if kind == "string" else ("name", value)
            if kind == "name" and self.took("."):
                node = ("field", value, self.tokens.pop()[1])
        while self.took("|"):
            if not self.took("line"):
                raise ValueError("the only filter is line")
            node = ("line", node)
        return node


def _value(node: tuple) -> Callable[[dict], str | bool]:
    """A closure that gives the node's value; values from outside come escaped."""
    kind = node[0]
    if kind == "const":
        return lambda scope, v=node[1]: v
    if kind == "name":
        return lambda scope, n=node[1]: escape(str(scope[n]))
    if kind == "field":
        return lambda scope, n=node[1], f=node[2]: escape(scope[n][f])
    a = _value(node[1])
    if kind == "not":
        return lambda scope: not a(scope)
    if kind == "line":
        return lambda scope: one_line(a(scope))
    b = _value(node[2])
    return {"and": lambda scope: a(scope) and b(scope), "or": lambda scope: a(scope) or b(scope),
            "+": lambda scope: a(scope) + b(scope), "==": lambda scope: a(scope) == b(scope),
            "!=": lambda scope: a(scope) != b(scope)}[kind]


def _folded(node: tuple) -> tuple:
    """The expression with every part that has only constants replaced by its value."""
    if node[0] in ("const", "name", "field"):
        return node
    node = (node[0], *map(_folded, node[1:]))
    return ("const", _value(node)({})) if all(x[0] == "const" for x in node[1:]) else node


def _fold(nodes: list[tuple]) -> list[tuple]:
    """Print constants as text, decide constant tests and merge neighbouring text."""
    out: list[tuple] = []
    for node in nodes:
        if node[0] == "print":
            inner = _folded(node[1])
            made = [("const", str(inner[1])) if inner[0] == "const" else ("print", inner)]
        elif node[0] == "for":
            made = [(*node[:3], _fold(node[3]))]
        elif node[0] == "if":
            test, yes, no = _folded(node[1]), _fold(node[2]), _fold(node[3])
            made = (yes if test[1] else no) if test[0] == "const" else [("if", test, yes, no)]
        elif node[0] == "generation":
            made = [("generation", _fold(node[1]))]
        else:
            made = [node]
        for x in made:
            if x[0] == "const" and out and out[-1][0] == "const":
                out[-1] = ("const", out[-1][1] + x[1])
            elif x != ("const", ""):
                out.append(x)
    return out


def _render(nodes: list[tuple]) -> Render:
    steps = [_step(node) for node in nodes]

    def run(scope: dict) -> Iterator[Piece]:
        for step in steps:
            yield from step(scope)
    return run


def _step(node: tuple) -> Render:
    kind = node[0]
    if kind == "const":
        return lambda scope, piece=(node[1], False): (piece,)
    if kind == "print":
        value = _value(node[1])
        return lambda scope: ((str(value(scope)), False),)
    if kind == "generation":
        inner = _render(node[1])
        return lambda scope: ((text, True) for text, _ in inner(scope))
    if kind == "if":
        test, yes, no = _value(node[1]), _render(node[2]), _render(node[3])
        return lambda scope: yes(scope) if test(scope) else no(scope)
    body = _render(node[3])
    return lambda scope, name=node[1], items=node[2]: (
        piece for item in scope[items] for piece in body({**scope, name: item}))


def compile_template(source: str) -> Callable[[Iterable[dict]], Iterator[Piece]]:
    """Compile a template into a function from messages to pieces of output.

    Messages are taken one by one, so a conversation of any length can be
    rendered as a stream.
    """
    run = _render(_fold(_Parser(source).block()[0]))
    return lambda messages: run({"messages": messages})
