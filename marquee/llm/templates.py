"""A small template language for chat formats, compiled to Python closures.

A template is text with ``{{ expression }}`` and the blocks ``{% for x in list
%}``, ``{% if %}``/``{% elif %}``/``{% else %}`` and ``{% generation %}``, each
closed by its ``end...``. Expressions have strings, whole numbers, names,
``a.b`` and ``a['b']``, ``== != + and or not``, brackets and ``| filter``.

Templates can't harm their host: names resolve only to what the caller passes,
``a.b`` reads keys of mappings and never Python attributes, and nothing can be
called but the given filters.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field

BLOCKS = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.DOTALL)
TOKENS = re.compile(r"""\s*(?:('[^']*'|"[^"]*")|(\d+)|([A-Za-z_]\w*)|(==|!=|[+.|()\[\]]))""")
#: Operators from the loosest to the tightest; ``not`` stands between the words and the comparisons.
BINARY = [("or",), ("and",), ("==", "!="), ("+",)]
APPLY = {"==": lambda a, b: a == b, "!=": lambda a, b: a != b, "+": lambda a, b: a + b}


class TemplateError(ValueError):
    """The template breaks the rules of the language."""


@dataclass
class Output:
    """Rendered text and the (start, end) spans that the model is to generate."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


def tokens(source: str) -> list[tuple[str, object]]:
    found, at, source = [], 0, source.rstrip()
    while at < len(source):
        if not (m := TOKENS.match(source, at)):
            raise TemplateError(f"unexpected text: {source[at:]!r}")
        text, number, name, mark = m.groups()
        found.append(("const", text[1:-1]) if text else ("const", int(number)) if number else
                     ("name", name) if name else ("mark", mark))
        at = m.end()
    return [*found, ("end", None)]


class Expression:
    """Parses one expression to nested tuples, operator first."""

    def __init__(self, source: str):
        self.rest = tokens(source)
        self.tree = self.binary(0)
        self.take("end")

    def take(self, kind: str, *values: object) -> object:
        if self.rest[0][0] != kind or values and self.rest[0][1] not in values:
            raise TemplateError(f"expected {values or kind}, found {self.rest[0][1]!r}")
        return self.rest.pop(0)[1]

    def sees(self, *values: str) -> bool:
        return self.rest[0][0] in ("mark", "name") and self.rest[0][1] in values

    def binary(self, level: int) -> tuple:
        if level == 2 and self.sees("not"):
            self.rest.pop(0)
            return "not", self.binary(2)
        if level == len(BINARY):
            return self.value()
        left = self.binary(level + 1)
        while self.sees(*BINARY[level]):
            left = self.rest.pop(0)[1], left, self.binary(level + 1)
        return left

    def value(self) -> tuple:
        if self.sees("("):
            self.rest.pop(0)
            node = self.binary(0)
            self.take("mark", ")")
        elif self.rest[0][0] in ("const", "name"):
            node = self.rest.pop(0)
        else:
            raise TemplateError(f"expected a value, found {self.rest[0][1]!r}")
        while self.sees(".", "[", "|"):
            mark = self.rest.pop(0)[1]
            if mark == "[":
                node = "get", node, self.binary(0)
                self.take("mark", "]")
            else:
                name = self.take("name")
                node = ("get", node, ("const", name)) if mark == "." else ("filter", node, name)
        return node


def parse(source: str) -> list[tuple]:
    """The template's syntax tree: text, print, for, if and generation nodes."""
    pieces = BLOCKS.split(source)

    def body(closers: tuple[str, ...]) -> tuple[list[tuple], str, str]:
        nodes = []
        while pieces:
            piece = pieces.pop(0)
            if piece.startswith("{{"):
                nodes.append(("print", Expression(piece[2:-2]).tree))
            elif not piece.startswith("{%"):
                nodes.append(("text", piece))
            else:
                word, _, rest = piece[2:-2].strip().partition(" ")
                if word in closers:
                    return nodes, word, rest
                nodes.append(block(word, rest))
        if closers:
            raise TemplateError(f"missing {closers[-1]}")
        return nodes, "", ""

    def block(word: str, rest: str) -> tuple:
        if word == "for":
            if not (m := re.fullmatch(r"\s*([A-Za-z_]\w*)\s+in\s+(.+)", rest, re.DOTALL)):
                raise TemplateError(f"not a loop: {rest!r}")
            return "for", m[1], Expression(m[2]).tree, body(("endfor",))[0]
        if word == "generation":
            return "generation", body(("endgeneration",))[0]
        if word != "if":
            raise TemplateError(f"unknown block: {word!r}")
        then, closer, other = body(("elif", "else", "endif"))
        if closer == "elif":
            return "if", Expression(rest).tree, then, [block("if", other)]
        return "if", Expression(rest).tree, then, body(("endif",))[0] if closer == "else" else []

    return body(())[0]


def fold(node: tuple, filters: dict[str, Callable]) -> tuple:
    """Computes what doesn't depend on the values passed in."""
    kind, *args = node
    if kind in ("const", "name"):
        return node
    if kind == "filter":
        inner = fold(args[0], filters)
        if args[1] not in filters:
            raise TemplateError(f"unknown filter: {args[1]!r}")
        return ("const", filters[args[1]](inner[1])) if inner[0] == "const" else (kind, inner, args[1])
    args = [fold(a, filters) for a in args]
    folded = kind, *args
    return ("const", evaluator(folded, filters)({})) if all(a[0] == "const" for a in args) else folded


def fold_body(nodes: list[tuple], filters: dict[str, Callable]) -> list[tuple]:
    """Folds expressions, keeps only the taken side of settled conditions and
    joins neighbouring text."""
    out: list[tuple] = []
    for kind, *args in nodes:
        if kind == "print":
            tree = fold(args[0], filters)
            found = [("text", as_text(tree[1]))] if tree[0] == "const" else [("print", tree)]
        elif kind == "for":
            found = [("for", args[0], fold(args[1], filters), fold_body(args[2], filters))]
        elif kind == "generation":
            found = [("generation", fold_body(args[0], filters))]
        elif kind == "if":
            test, then, other = fold(args[0], filters), fold_body(args[1], filters), fold_body(args[2], filters)
            found = (then if test[1] else other) if test[0] == "const" else [("if", test, then, other)]
        else:
            found = [(kind, *args)]
        for node in found:
            if node[0] == "text" and out and out[-1][0] == "text":
                out[-1] = "text", out[-1][1] + node[1]
            elif node != ("text", ""):
                out.append(node)
    return out


def as_text(value: object) -> str:
    return "" if value is None else str(value)


def evaluator(node: tuple, filters: dict[str, Callable]) -> Callable[[dict], object]:
    kind, *args = node
    if kind == "const":
        return lambda scope, value=args[0]: value
    if kind == "name":
        return lambda scope, name=args[0]: scope.get(name)
    if kind == "filter":
        inner, apply = evaluator(args[0], filters), filters[args[1]]
        return lambda scope: apply(inner(scope))
    first, *more = (evaluator(a, filters) for a in args)
    if kind == "not":
        return lambda scope: not first(scope)
    second = more[0]
    if kind == "and":
        return lambda scope: first(scope) and second(scope)
    if kind == "or":
        return lambda scope: first(scope) or second(scope)
    if kind == "get":
        return lambda scope: item(first(scope), second(scope))
    return lambda scope, apply=APPLY[kind]: apply(first(scope), second(scope))


def item(holder: object, key: object) -> object:
    if isinstance(holder, dict):
        return holder.get(key)
    if isinstance(holder, list) and isinstance(key, int):
        return holder[key] if key < len(holder) else None
    raise TemplateError(f"{key!r} can only be read from a mapping or a list")


def writer(nodes: list[tuple], filters: dict[str, Callable]) -> Callable[[dict, Output], None]:
    steps = [_step(node, filters) for node in nodes]

    def run(scope: dict, out: Output) -> None:
        for step in steps:
            step(scope, out)

    return run


def _step(node: tuple, filters: dict[str, Callable]) -> Callable[[dict, Output], None]:
    kind, *args = node
    if kind == "text":
        return lambda scope, out: out.write(args[0])
    if kind == "print":
        value = evaluator(args[0], filters)
        return lambda scope, out: out.write(as_text(value(scope)))
    if kind == "if":
        test, then, other = evaluator(args[0], filters), writer(args[1], filters), writer(args[2], filters)
        return lambda scope, out: (then if test(scope) else other)(scope, out)
    inner = writer(args[-1], filters)
    if kind == "generation":
        def generation(scope: dict, out: Output) -> None:
            start = out.length
            inner(scope, out)
            out.spans.append((start, out.length))

        return generation
    items = evaluator(args[1], filters)

    def loop(scope: dict, out: Output) -> None:
        for value in items(scope) or []:
            inner({**scope, args[0]: value}, out)

    return loop


def compile_template(source: str, filters: dict[str, Callable]) -> Callable[..., Output]:
    """A function that renders the template with the values passed by name."""
    run = writer(fold_body(parse(source), filters), filters)

    def render(**scope: object) -> Output:
        out = Output()
        run(scope, out)
        return out

    return render
