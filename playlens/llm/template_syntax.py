"""Parser and AST for chat templates, a small subset of Jinja.

    {{ expression }}   {# comment #}   {% set name = expression %}
    {% if a %} ... {% elif b %} ... {% else %} ... {% endif %}
    {% for message in messages %} ... {% endfor %}
    {% generation %} ... {% endgeneration %}

Expressions support literals, names, ``a.b`` and ``a['b']``, filters such as ``a | replace('x', 'y')``, the operators
in ``PRECEDENCE``, ``not``, and ``a if b else c``. A ``-`` inside a delimiter strips whitespace on that side.
"""

from __future__ import annotations

import ast
import re
from collections import deque
from dataclasses import dataclass

_COMPARISONS = ("==", "!=", "<", "<=", ">", ">=", "in")
PRECEDENCE = {
    "or": 1,
    "and": 2,
    **dict.fromkeys(_COMPARISONS, 4),
    "+": 5,
    "-": 5,
    "~": 6,
    "%": 7,
}
_NOT_PRECEDENCE = 3
_LITERALS = {"true": True, "false": False, "none": None}

_STRING = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
_TAG = re.compile(
    rf"""\{{\#.*?\#\}}|\{{([{{%])(-?)((?:{_STRING}|[^'"])*?)(-?)([}}%])\}}""", re.DOTALL
)
_TOKEN = re.compile(rf"{_STRING}|\w+|[=!<>]=|\S", re.DOTALL)


class TemplateError(ValueError):
    """Raised when a template is malformed or uses a feature that the sandbox does not support."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Variable:
    """A possibly dotted name, such as ``message.role``. Resolved as a single scope key, never by attribute access."""

    name: str


@dataclass(frozen=True)
class Operation:
    """An operator, a filter (``|name``) or a conditional (``if``, with operands condition, true value, false value)."""

    name: str
    operands: tuple[Expression, ...]


@dataclass(frozen=True)
class Output:
    value: Expression


@dataclass(frozen=True)
class Assignment:
    name: str
    value: Expression


@dataclass(frozen=True)
class Branch:
    test: Expression
    then: Block
    otherwise: Block


@dataclass(frozen=True)
class Loop:
    name: str
    body: Block


@dataclass(frozen=True)
class Generation:
    body: Block


Expression = Constant | Variable | Operation
Statement = Output | Assignment | Branch | Loop | Generation
Block = tuple[Statement, ...]


def parse(source: str) -> Block:
    block, _ = _parse_block(_tokenize_template(source), ())
    return block


class _Tag:
    """Recursive descent parser for the tokens inside a single tag."""

    def __init__(self, text: str):
        self.text = text.strip()
        self.tokens = deque(_TOKEN.findall(text))

    def peek(self) -> str:
        return self.tokens[0] if self.tokens else ""

    def accept(self, token: str) -> bool:
        return self.peek() == token and bool(self.tokens.popleft())

    def expect(self, pattern: str, description: str | None = None) -> str:
        if not re.fullmatch(
            pattern if description else re.escape(pattern), self.peek(), re.DOTALL
        ):
            raise TemplateError(
                f"expected {description or repr(pattern)}, not {self.peek()!r}, in {self.text!r}"
            )
        return self.tokens.popleft() if self.tokens else ""

    def name(self) -> str:
        return self.expect(r"[A-Za-z]\w*", "a name")

    def end(self) -> None:
        self.expect("", "the end of the tag")

    def last_expression(self) -> Expression:
        expr = self.expression()
        self.end()
        return expr

    def expression(self) -> Expression:
        expr = self._binary(0)
        if not self.accept("if"):
            return expr
        condition = self._binary(0)
        return Operation(
            "if",
            (
                condition,
                expr,
                self.expression() if self.accept("else") else Constant(None),
            ),
        )

    def _binary(self, level: int) -> Expression:
        expr = (
            Operation("not", (self._binary(_NOT_PRECEDENCE),))
            if self.accept("not")
            else self._filtered()
        )
        while PRECEDENCE.get(self.peek(), 0) > level:
            op = self.tokens.popleft()
            expr = Operation(op, (expr, self._binary(PRECEDENCE[op])))
        return expr

    def _filtered(self) -> Expression:
        expr = self._atom()
        while self.accept("|"):
            name, operands = self.name(), [expr]
            if self.accept("("):
                while not self.accept(")"):
                    if operands[1:]:
                        self.expect(",")
                    operands.append(self.expression())
            expr = Operation(f"|{name}", tuple(operands))
        return expr

    def _string(self) -> str:
        return ast.literal_eval(self.expect(_STRING, "a string").replace("\n", "\\n"))

    def _atom(self) -> Expression:
        if self.accept("("):
            expr = self.expression()
            self.expect(")")
            return expr
        if self.peek().isdecimal():
            return Constant(int(self.tokens.popleft()))
        if self.peek().startswith(("'", '"')):
            return Constant(self._string())
        if self.peek().lower() in _LITERALS:
            return Constant(_LITERALS[self.tokens.popleft().lower()])
        path = [self.name()]
        while self.peek() in (".", "["):
            if self.accept("."):
                path.append(self.name())
            elif self.accept("["):
                path.append(self._string())
                self.expect("]")
        return Variable(".".join(path))


def _tokenize_template(source: str) -> deque[Output | _Tag]:
    """Split a template into parsed ``Output`` nodes and unparsed statement tags."""
    segments: deque[Output | _Tag] = deque()

    def add_text(text: str, strip_left: bool, strip_right: bool) -> None:
        if unclosed_tag := re.search(r"\{[{%#]", text):
            raise TemplateError(
                f"unclosed tag at {text[unclosed_tag.start() :][:30]!r}"
            )
        text = text.lstrip() if strip_left else text
        segments.append(Output(Constant(text.rstrip() if strip_right else text)))

    offset, strip_next = 0, False
    for match in _TAG.finditer(source):
        open_delim, strip_before, content, strip_after, close_delim = match.groups()
        add_text(source[offset : match.start()], strip_next, bool(strip_before))
        if (open_delim == "%") != (close_delim == "%"):
            raise TemplateError(f"mismatched delimiters in {match[0]!r}")
        if open_delim:
            segments.append(
                _Tag(content)
                if open_delim == "%"
                else Output(_Tag(content).last_expression())
            )
        offset = match.end()
        strip_next = bool(strip_after)
    add_text(source[offset:], strip_next, False)
    return segments


def _parse_block(
    segments: deque[Output | _Tag], end_keywords: tuple[str, ...]
) -> tuple[Block, _Tag | None]:
    """Parse statements until a tag starts with one of ``end_keywords``, and return them along with that tag."""
    statements = []
    while segments:
        segment = segments.popleft()
        if isinstance(segment, _Tag) and segment.peek() in end_keywords:
            return tuple(statements), segment
        statements.append(
            _parse_statement(segment, segments)
            if isinstance(segment, _Tag)
            else segment
        )
    if end_keywords:
        raise TemplateError(f"missing {end_keywords[-1]}")
    return tuple(statements), None


def _parse_body(
    start_tag: _Tag, segments: deque[Output | _Tag], end_keyword: str
) -> Block:
    start_tag.end()
    body, end_tag = _parse_block(segments, (end_keyword,))
    end_tag.expect(end_keyword)
    end_tag.end()
    return body


def _parse_statement(tag: _Tag, segments: deque[Output | _Tag]) -> Statement:
    if tag.accept("set"):
        name = tag.name()
        tag.expect("=")
        return Assignment(name, tag.last_expression())
    if tag.accept("for"):
        name = tag.name()
        tag.expect("in")
        tag.expect("messages")
        return Loop(name, _parse_body(tag, segments, "endfor"))
    if tag.accept("generation"):
        return Generation(_parse_body(tag, segments, "endgeneration"))
    if tag.accept("if"):
        return _parse_branch(tag, segments)
    raise TemplateError(f"unexpected statement {tag.text!r}")


def _parse_branch(tag: _Tag, segments: deque[Output | _Tag]) -> Branch:
    condition = tag.last_expression()
    then_block, end_tag = _parse_block(segments, ("elif", "else", "endif"))
    if end_tag.accept("elif"):
        return Branch(condition, then_block, (_parse_branch(end_tag, segments),))
    if end_tag.accept("else"):
        return Branch(condition, then_block, _parse_body(end_tag, segments, "endif"))
    end_tag.expect("endif")
    end_tag.end()
    return Branch(condition, then_block, ())
