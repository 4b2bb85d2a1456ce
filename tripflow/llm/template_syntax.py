"""Parser for the subset of Jinja commonly used in chat templates, excluding anything that could execute code.

    {{ value }}   {# comment #}   {% set name = value %}   {% if %} {% elif %} {% else %} {% endif %}
    {% for message in messages %} {% endfor %}   {% generation %} {% endgeneration %}

Values are strings, integers, booleans, lists, and names such as message.role or messages[0]['role']. Expressions
support `a if b else c`, `or`, `and`, `not`, comparisons, `in`, `not in`, `is defined`, `+`, `-`, `~`, `%`,
`| filter` and `.method()`. `raise_exception(reason)` rejects a conversation. A minus sign just inside a tag delimiter
strips the whitespace on that side of the tag.
"""

import ast
import re
from collections import deque
from typing import NamedTuple

_STRING = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
_TAG = re.compile(
    rf"""\{{#.*?#\}}|\{{([{{%])(-?)((?:{_STRING}|[^'"])*?)(-?)[%}}]\}}""", re.DOTALL
)
_TOKEN = re.compile(rf"{_STRING}|\w+|[=!<>]=|\S", re.DOTALL)
# Operators from lowest to highest precedence.
_PRECEDENCE = (
    ("or",),
    ("and",),
    ("not",),
    ("==", "!=", "<", "<=", ">", ">=", "in"),
    ("+", "-"),
    ("~",),
    ("%",),
)


class TemplateError(ValueError):
    """Raised when a template is malformed or uses something the sandbox does not allow."""


class Node(NamedTuple):
    """A node of the syntax tree.

    Expression kinds are "constant", "name", "defined" (tests a name), "call" (operator, filter or method),
    "and" and "or" (left, right), "choice" (test, then, otherwise) and "refusal" (reason).
    Statement kinds are "block", "output", "if" (test, then, otherwise), "set" and "for" (bind a name) and "generation".
    """

    kind: str
    value: object = None
    children: tuple["Node", ...] = ()


def parse(source: str) -> Node:
    """Parse a template into a syntax tree rooted at a block node."""
    block, _ = _block(_tokenize_tags(source), ("",))
    return block


class _Tag:
    """Recursive descent parser for the tokens of one tag. Plain text and {{ }} are parsed as `output` statements."""

    def __init__(self, *tokens: str):
        self._shown = " ".join(tokens)
        self._tokens = deque(tokens)

    def peek(self, offset: int = 0) -> str:
        return self._tokens[offset] if offset < len(self._tokens) else ""

    def accept(self, *candidates: str) -> str | None:
        return (
            self._tokens.popleft()
            if self._tokens and self._tokens[0] in candidates
            else None
        )

    def _accept_both(self, first: str, second: str) -> str | None:
        return (
            f"{self.accept(first)} {self.accept(second)}"
            if (self.peek(), self.peek(1)) == (first, second)
            else None
        )

    def expect(self, *expected: str) -> None:
        for token in expected:
            if not self.accept(token):
                raise self.error(repr(token))

    def finish(self) -> None:
        if self._tokens:
            raise self.error("the end of the tag")

    def error(self, expected: str) -> TemplateError:
        location = (
            f"at {self.peek()!r} in: {self._shown}"
            if self._shown
            else "before the template ends"
        )
        return TemplateError(f"expected {expected} {location}")

    def name(self) -> str:
        if not self.peek().isidentifier():
            raise self.error("a name")
        return self._tokens.popleft()

    def last_value(self) -> Node:
        value = self._value()
        self.finish()
        return value

    def _value(self) -> Node:
        value = self._operation(0)
        if not self.accept("if"):
            return value
        test = self._operation(0)
        return Node(
            "choice",
            None,
            (
                test,
                value,
                self._value() if self.accept("else") else Node("constant", ""),
            ),
        )

    def _operation(self, level: int) -> Node:
        if level == len(_PRECEDENCE):
            return self._with_suffixes(self._operand())
        if _PRECEDENCE[level] == ("not",):
            return (
                Node("call", "not", (self._operation(level),))
                if self.accept("not")
                else self._operation(level + 1)
            )
        left = self._operation(level + 1)
        while operator := self._operator(_PRECEDENCE[level]):
            operands = (left, self._operation(level + 1))
            left = (
                Node(operator, None, operands)
                if operator in ("or", "and")
                else Node("call", operator, operands)
            )
        return left

    def _operator(self, candidates: tuple[str, ...]) -> str | None:
        return self.accept(*candidates) or (
            self._accept_both("not", "in") if "in" in candidates else None
        )

    def _with_suffixes(self, value: Node) -> Node:
        if value.kind == "name" and self.accept("is"):
            is_negated = self.accept("not")
            test = Node("defined", value.value)
            self.expect("defined")
            return Node("call", "not", (test,)) if is_negated else test
        while self.peek() == "|" or self._is_at_method():
            function = f"{self.accept('|', '.')} {self.name()}"
            value = Node(
                "call",
                function,
                (value, *(self._values(")") if self.accept("(") else ())),
            )
        return value

    def _is_at_method(self) -> bool:
        return self.peek() == "." and self.peek(2) == "("

    def _values(self, end_token: str) -> tuple[Node, ...]:
        values = []
        while not self.accept(end_token):
            values.append(self._value())
            if self.peek() != end_token:
                self.expect(",")
        return tuple(values)

    def _operand(self) -> Node:
        if self.accept("("):
            value = self._value()
            self.expect(")")
            return value
        if self.accept("["):
            return Node("call", "list", self._values("]"))
        if self._accept_both("raise_exception", "("):
            reason = self._value()
            self.expect(")")
            return Node("refusal", None, (reason,))
        if bool_token := self.accept("true", "false", "True", "False"):
            return Node("constant", bool_token.lower() == "true")
        if not self.peek().isidentifier():
            return Node("constant", self._literal())
        name = self.name()
        while not self._is_at_method() and (accessor := self.accept(".", "[")):
            name += f".{self.name() if accessor == '.' else self._literal()}"
            if accessor == "[":
                self.expect("]")
        return Node("name", name)

    def _literal(self) -> str | int:
        if not re.fullmatch(rf"{_STRING}|0|[1-9][0-9]*", self.peek(), re.DOTALL):
            raise self.error("a value")
        return ast.literal_eval(
            self._tokens.popleft().replace("\n", r"\n").replace("\r", r"\r")
        )


def _tokenize_tags(source: str) -> deque[_Tag]:
    """Split a template into tags in source order, followed by an empty end-of-input tag."""
    tags, position, lstrip_text = deque(), 0, False
    for match in [*_TAG.finditer(source), None]:
        delimiter, strip_before, content, strip_after = (
            match.groups() if match else (None,) * 4
        )
        text = source[position : match and match.start()]
        text = text.lstrip() if lstrip_text else text
        if unclosed := re.search(r"\{[{%#].{0,30}", text):
            raise TemplateError(f"a tag is not closed: {unclosed[0]}")
        tags.append(_Tag("output", repr(text.rstrip() if strip_before else text)))
        if delimiter:
            tokens = _TOKEN.findall(content)
            tags.append(
                _Tag(*tokens)
                if delimiter == "%" and tokens
                else _Tag("output", *tokens)
            )
        position = match and match.end()
        lstrip_text = strip_after
    return tags + deque([_Tag()])


def _block(tags: deque[_Tag], end_keywords: tuple[str, ...]) -> tuple[Node, _Tag]:
    """Parse statements until a tag starts with one of `end_keywords`. Return the block and that tag."""
    statements = []
    while (tag := tags.popleft()).peek() not in end_keywords:
        match tag.accept("output", "set", "if", "for", "generation"):
            case "output":
                statements.append(Node("output", None, (tag.last_value(),)))
            case "set":
                name = tag.name()
                tag.expect("=")
                statements.append(Node("set", name, (tag.last_value(),)))
            case "if":
                statements.append(_parse_if(tag, tags))
            case "for":
                name = tag.name()
                tag.expect("in", "messages")
                statements.append(
                    Node("for", name, (_parse_block_body(tag, tags, "endfor"),))
                )
            case "generation":
                statements.append(
                    Node(
                        "generation",
                        None,
                        (_parse_block_body(tag, tags, "endgeneration"),),
                    )
                )
            case _:
                raise tag.error(
                    " or ".join(["a statement", *filter(None, end_keywords)])
                )
    return Node("block", None, tuple(statements)), tag


def _parse_block_body(opening_tag: _Tag, tags: deque[_Tag], end_keyword: str) -> Node:
    opening_tag.finish()
    body, closing_tag = _block(tags, (end_keyword,))
    closing_tag.expect(end_keyword)
    closing_tag.finish()
    return body


def _parse_if(opening_tag: _Tag, tags: deque[_Tag]) -> Node:
    test = opening_tag.last_value()
    body, closing_tag = _block(tags, ("elif", "else", "endif"))
    match closing_tag.accept("elif", "else", "endif"):
        case "elif":
            otherwise = _parse_if(closing_tag, tags)
        case "else":
            otherwise = _parse_block_body(closing_tag, tags, "endif")
        case _:
            closing_tag.finish()
            otherwise = Node("block")
    return Node("if", None, (test, body, otherwise))
