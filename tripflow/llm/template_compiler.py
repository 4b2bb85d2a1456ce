"""Compile a chat template to Python closures.

The sandbox is an allowlist of names, operators, filters and methods, checked at compile time. Templates cannot access
Python attributes or evaluate Python code, and the only loop is a single pass over the messages. As in Jinja, variables
set in the loop body are scoped to one iteration. Besides the current message, a template can access only the first
message and the message count, so any slice of a conversation can be rendered independently.
"""

import operator
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import chain
from typing import NamedTuple, NoReturn

from tripflow.llm.template_syntax import Node, TemplateError, parse

_OPERATORS = {
    "not": operator.not_,
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda item, container: item in container,
    "not in": lambda item, container: item not in container,
    "list": lambda *items: list(items),
    "+": operator.add,
    "-": operator.sub,
    "~": lambda left, right: f"{left}{right}",
    "%": lambda left, right: operator.index(left) % right,
}
# String functions available to templates as both filters and methods.
_STRING_FUNCTIONS = {
    "lower": str.lower,
    "upper": str.upper,
    "capitalize": str.capitalize,
    "replace": str.replace,
}
_FILTERS = _STRING_FUNCTIONS | {"trim": str.strip, "length": len}
_METHODS = _STRING_FUNCTIONS | {
    "strip": str.strip,
    "lstrip": str.lstrip,
    "rstrip": str.rstrip,
    "title": str.title,
    "startswith": str.startswith,
    "endswith": str.endswith,
}
_LOOP_FIELDS = ("index", "index0", "first", "last", "length")
_FIRST_MESSAGE = ("messages.0.role", "messages.0.content")
_MESSAGE_COUNT = "messages | length"
# Sentinel for a variable that is assigned in only some branches.
_UNKNOWN = Node("unsure")


class RefusedConversationError(Exception):
    """Raised when a template calls `raise_exception`."""


class Output:
    """Buffer for rendered text and the spans written by generation blocks, as code point offsets."""

    def __init__(self):
        self.parts: list[str] = []
        self.length = 0
        self.spans: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)

    def mark(self, start: int) -> None:
        """Record the span written since `start`, merging it with any nested or adjacent spans."""
        while self.spans and self.spans[-1][1] >= start:
            start = min(start, self.spans.pop()[0])
        if start < self.length:
            self.spans.append((start, self.length))


Message = tuple[str, str]
Value = Callable[[dict], object]
Statement = Callable[[dict, Output], None]


class CompiledTemplate(NamedTuple):
    """A constant-folded `tree` and the closures that run `before` the loop, for `each` message and `after` the loop."""

    tree: Node
    variable: str
    before: Statement
    each: Statement
    after: Statement

    @property
    def reads_first_message(self) -> bool:
        return any(
            node.kind == "name" and node.value in _FIRST_MESSAGE
            for node in _walk(self.tree)
        )

    @property
    def can_refuse(self) -> bool:
        return any(node.kind == "refusal" for node in _walk(self.tree))

    def render(
        self,
        messages: Sequence[Message],
        offset: int = 0,
        total: int | None = None,
        first_message: Message | None = None,
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render (role, content) pairs to text and generation spans. May raise `RefusedConversationError`.

        To render a slice of a conversation, pass its `offset`, the `total` message count and the `first_message`.
        """
        total = len(messages) if total is None else total
        first_message = first_message or next(iter(messages), ("", ""))
        context = {_MESSAGE_COUNT: total, **dict(zip(_FIRST_MESSAGE, first_message))}
        output = Output()
        self.before(context, Output() if offset else output)
        keys = _loop_names(self.variable)
        for index, (role, content) in enumerate(messages, offset):
            values = (
                role,
                content,
                index + 1,
                index,
                index == 0,
                index == total - 1,
                total,
            )
            self.each(context | dict(zip(keys, values)), output)
        if offset + len(messages) == total:
            self.after(context, output)
        return "".join(output.parts), output.spans


def compile_template(
    source: str,
    constants: Mapping[str, str | int] | None = None,
    filters: Mapping[str, Callable] | None = None,
) -> CompiledTemplate:
    """Parse a template, fold `constants` into it and generate its closures. Raises `TemplateError` if it is invalid."""
    functions = _OPERATORS | {
        f"| {name}": function
        for name, function in {**_FILTERS, **(filters or {})}.items()
    }
    functions |= {f". {name}": function for name, function in _METHODS.items()}
    bindings = {
        name: Node("constant", value) for name, value in (constants or {}).items()
    }
    assignments = tuple(Node("set", name, (value,)) for name, value in bindings.items())
    tree = _fold(
        parse(source),
        bindings | {name: Node("name", name) for name in _FIRST_MESSAGE},
        functions,
    )
    loop_indices = [
        index
        for index, statement in enumerate(tree.children)
        if statement.kind == "for"
    ]
    if len(loop_indices) != 1 or sum(node.kind == "for" for node in _walk(tree)) != 1:
        raise TemplateError(
            "a template needs exactly one loop over the messages, outside any other block"
        )
    (loop_index,) = loop_indices
    loop = tree.children[loop_index]
    parts = (
        assignments + tree.children[:loop_index],
        loop.children,
        tree.children[loop_index + 1 :],
    )
    return CompiledTemplate(
        tree,
        loop.value,
        *(_compile_statement(Node("block", None, part), functions) for part in parts),
    )


def _loop_names(variable: str) -> list[str]:
    return [
        f"{variable}.role",
        f"{variable}.content",
        *(f"loop.{field}" for field in _LOOP_FIELDS),
    ]


def _walk(node: Node) -> Iterator[Node]:
    yield node
    for child in node.children:
        yield from _walk(child)


def _fold(
    node: Node, bindings: dict[str, Node], functions: Mapping[str, Callable]
) -> Node:
    """Constant-fold everything that does not depend on the messages. `bindings` maps each name in scope to its node."""

    def fold(child: Node, scope: dict[str, Node] = bindings) -> Node:
        return _fold(child, scope, functions)

    match node:
        case Node("name", name):
            if bindings.get(name, _UNKNOWN) is _UNKNOWN:
                allowed_names = sorted(
                    name
                    for name, binding in bindings.items()
                    if binding is not _UNKNOWN
                )
                raise TemplateError(
                    f"{name} is not among the names that the template may use: {allowed_names}"
                )
            return bindings[name]
        case Node("defined", name):
            if bindings.get(name) is _UNKNOWN:
                raise TemplateError(
                    f"{name} is set in only some branches; give it a value before them"
                )
            return Node("constant", name in bindings or name == "messages")
        case Node("call", "| length", (Node("name", "messages"),)):
            return Node("name", _MESSAGE_COUNT)
        case Node("call", name, arguments):
            if name not in functions:
                raise TemplateError(f"there is no filter or method {name}")
            return _fold_call(
                node._replace(children=tuple(map(fold, arguments))), functions[name]
            )
        case Node("and" | "or", _, (left, right)):
            if (left := fold(left)).kind == "constant":
                return left if bool(left.value) == (node.kind == "or") else fold(right)
            return node._replace(children=(left, fold(right)))
        case Node("choice" | "if", _, (test, then, otherwise)):
            if (test := fold(test)).kind == "constant":
                return fold(then if test.value else otherwise)
            scopes = (dict(bindings), dict(bindings))
            branches = (fold(then, scopes[0]), fold(otherwise, scopes[1]))
            for name in scopes[0].keys() | scopes[1].keys():
                bindings[name] = _merge_branch_bindings(
                    name, *(scope.get(name, _UNKNOWN) for scope in scopes)
                )
            return node._replace(children=(test, *branches))
        case Node("set", name, (value,)):
            value = fold(value)
            bindings[name] = value if value.kind == "constant" else Node("name", name)
            return node._replace(children=(value,))
        case Node("for", variable, (body,)):
            scope = bindings | {
                name: Node("name", name) for name in _loop_names(variable)
            }
            return node._replace(children=(fold(body, scope),))
        case Node("block", _, statements):
            return _flatten_blocks(list(map(fold, statements)))
    return node._replace(children=tuple(map(fold, node.children)))


def _merge_branch_bindings(name: str, then_binding: Node, else_binding: Node) -> Node:
    """Return the binding of `name` after a conditional, given its binding in each branch."""
    if then_binding is _UNKNOWN or else_binding is _UNKNOWN:
        return _UNKNOWN
    return then_binding if then_binding is else_binding else Node("name", name)


def _fold_call(call: Node, function: Callable) -> Node:
    if any(argument.kind != "constant" for argument in call.children):
        return call
    try:
        return Node(
            "constant", function(*(argument.value for argument in call.children))
        )
    except (TypeError, ArithmeticError) as error:
        raise TemplateError(f"{call.value} does not apply here: {error}") from error


def _flatten_blocks(statements: Sequence[Node]) -> Node:
    """Flatten nested blocks into a single block and concatenate adjacent constant text."""
    merged = []
    for statement in chain.from_iterable(
        node.children if node.kind == "block" else [node] for node in statements
    ):
        if (text := _get_constant_text(statement)) is None:
            merged.append(statement)
        elif text:
            prefix = (
                _get_constant_text(merged.pop())
                if merged and _get_constant_text(merged[-1])
                else ""
            )
            merged.append(Node("output", None, (Node("constant", prefix + text),)))
    return Node("block", None, tuple(merged))


def _get_constant_text(statement: Node) -> str | None:
    is_constant = (
        statement.kind == "output" and statement.children[0].kind == "constant"
    )
    return str(statement.children[0].value) if is_constant else None


def _value(node: Node, functions: Mapping[str, Callable]) -> Value:
    match node.kind, [_value(child, functions) for child in node.children]:
        case "constant", []:
            return lambda context: node.value
        case "name", []:
            return operator.itemgetter(node.value)
        case "choice", [test, then, otherwise]:
            return lambda context: (
                then(context) if test(context) else otherwise(context)
            )
        case "and", [left, right]:
            return lambda context: left(context) and right(context)
        case "or", [left, right]:
            return lambda context: left(context) or right(context)
        case "refusal", [reason]:
            return lambda context: _raise_refusal(reason(context))
        case _, operands:
            function = functions[node.value]
            return lambda context: function(*[operand(context) for operand in operands])


def _raise_refusal(reason: object) -> NoReturn:
    raise RefusedConversationError(reason)


def _compile_statement(node: Node, functions: Mapping[str, Callable]) -> Statement:
    if node.kind in ("output", "set", "if"):
        evaluate = _value(node.children[0], functions)
        if node.kind == "output":
            return lambda context, output: output.write(str(evaluate(context)))
        if node.kind == "set":
            return lambda context, output: operator.setitem(
                context, node.value, evaluate(context)
            )
        then, otherwise = (
            _compile_statement(branch, functions) for branch in node.children[1:]
        )
        return lambda context, output: (then if evaluate(context) else otherwise)(
            context, output
        )

    body = [_compile_statement(child, functions) for child in node.children]

    def render_block(context: dict, output: Output) -> None:
        for statement in body:
            statement(context, output)

    def render_generation(context: dict, output: Output) -> None:
        start = output.length
        render_block(context, output)
        output.mark(start)

    return render_generation if node.kind == "generation" else render_block
