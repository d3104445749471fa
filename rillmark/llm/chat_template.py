"""A small, sandboxed template language for conversations.

A template is parsed into a syntax tree, its constants are folded, and each node is compiled to a closure::

    {{ bos }}{% for m in messages %}<{{ m.role }}>
    {%- if m.role == "assistant" %}{% generation %}{{ m.content }}{% endgeneration %}
    {%- else %}{{ m.content }}{% endif %}{% endfor %}

Expressions support literals, constants, the message's ``role`` and ``content``, ``loop.index``, ``index0``,
``first``, ``last`` and ``length``, the functions in ``FUNCTIONS``, ``+ - %``, comparisons, ``and or not``
and ``a if test else b``. Nothing else compiles and nothing is passed to ``eval``, so a template cannot
access Python objects and its run time is bounded by its messages. A dash inside a tag delimiter strips
whitespace on that side. ``generation`` marks the text that a model is trained to produce.

A template has exactly one loop, at the top level, so any slice of a conversation can be rendered independently.
"""

from __future__ import annotations

import ast
import operator
import re
from collections import deque
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field


class TemplateError(ValueError):
    """Raised when a template is malformed or uses unsupported syntax."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Variable:
    name: str


@dataclass(frozen=True)
class Call:
    function: Callable
    arguments: tuple[Node, ...]


@dataclass(frozen=True)
class Conditional:
    test: Node
    then: Node
    otherwise: Node


@dataclass(frozen=True)
class Output:
    value: Node


@dataclass(frozen=True)
class Generation:
    body: Node


@dataclass(frozen=True)
class Block:
    steps: tuple[Node, ...] = ()


Node = Constant | Variable | Call | Conditional | Output | Generation | Block

FUNCTIONS = {
    "trim": str.strip,
    "lower": str.lower,
    "upper": str.upper,
    "capitalize": str.capitalize,
    "length": len,
}
_OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Mod: lambda dividend, divisor: operator.index(dividend) % divisor,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda item, container: item in container,
    ast.NotIn: lambda item, container: item not in container,
}
_MESSAGE_FIELDS = ("role", "content")
_LOOP_FIELDS = ("index", "index0", "first", "last", "length")
_TAG_PATTERN = re.compile(r"(\{\{.*?\}\}|\{%.*?%\}|\{#.*?#\})", re.DOTALL)


@dataclass
class RenderResult:
    """Rendered text and the code point spans produced by ``generation`` blocks."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)

    @property
    def text(self) -> str:
        return "".join(self.parts)


class Template:
    """A compiled template. ``trees`` holds the constant-folded sections before, inside and after the loop."""

    def __init__(
        self, source: str, constants: Mapping[str, str | int | bool] | None = None
    ):
        self.trees = tuple(map(fold, _Parser(source, constants or {}).sections()))
        self._head, self._turn, self._tail = map(_compile_node, self.trees)

    def render(
        self,
        messages: Sequence[tuple[str, str]],
        start: int = 0,
        total: int | None = None,
    ) -> RenderResult:
        """Render (role, content) pairs that begin at index ``start`` in a conversation of ``total`` messages."""
        end = start + len(messages)
        total = end if total is None else total
        out = RenderResult()
        if start == 0:
            self._head({}, out)
        for index, message in enumerate(messages, start):
            values = (*message, index + 1, index, index == 0, index + 1 == total, total)
            self._turn(dict(zip(_MESSAGE_FIELDS + _LOOP_FIELDS, values)), out)
        if end == total:
            self._tail({}, out)
        return out


def fold(node: Node) -> Node:
    """Fold constant expressions, eliminate dead branches and merge adjacent literal output."""
    match node:
        case Call(function, arguments):
            arguments = tuple(map(fold, arguments))
            if not all(isinstance(argument, Constant) for argument in arguments):
                return Call(function, arguments)
            try:
                return Constant(function(*(argument.value for argument in arguments)))
            except (TypeError, ArithmeticError) as error:
                raise TemplateError(f"a constant expression fails: {error}") from error
        case Conditional(test, then, otherwise):
            test = fold(test)
            if isinstance(test, Constant):
                return fold(then if test.value else otherwise)
            return Conditional(test, fold(then), fold(otherwise))
        case Output(child) | Generation(child):
            return type(node)(fold(child))
        case Block(steps):
            merged = []
            for folded in map(fold, steps):
                for step in folded.steps if isinstance(folded, Block) else [folded]:
                    match merged[-1:], step:
                        case [Output(Constant(previous))], Output(Constant(current)):
                            merged[-1] = Output(Constant(f"{previous}{current}"))
                        case _:
                            merged.append(step)
            return Block(tuple(merged))
    return node


def _compile_node(node: Node) -> Callable[[dict, RenderResult], object]:
    match node:
        case Constant(value):
            return lambda scope, out: value
        case Variable(name):
            return lambda scope, out: scope[name]
        case Call(function, arguments):
            operands = list(map(_compile_node, arguments))
            return lambda scope, out: function(
                *[operand(scope, out) for operand in operands]
            )
        case Conditional():
            test, then, otherwise = map(
                _compile_node, (node.test, node.then, node.otherwise)
            )
            return lambda scope, out: (then if test(scope, out) else otherwise)(
                scope, out
            )
        case Output(child):
            evaluate = _compile_node(child)
            return lambda scope, out: out.write(str(evaluate(scope, out)))
        case Generation(child):
            render_body = _compile_node(child)

            def render_generation(scope: dict, out: RenderResult) -> None:
                start = out.length
                num_prior_spans = len(out.spans)
                render_body(scope, out)
                out.spans[num_prior_spans:] = [(start, out.length)]

            return render_generation
        case Block(child):
            steps = list(map(_compile_node, child))

            def render_block(scope: dict, out: RenderResult) -> None:
                for step in steps:
                    step(scope, out)

            return render_block


class _Parser:
    def __init__(self, source: str, constants: Mapping[str, object]):
        source = re.sub(
            r"-([}%#]\})\s*", r"\1", re.sub(r"\s*(\{[{%#])-", r"\1", source)
        )
        self._tokens = deque(token for token in _TAG_PATTERN.split(source) if token)
        self._constants = constants
        self._fields: dict[str, Sequence[str]] = {}

    def sections(self) -> tuple[Block, Block, Block]:
        head, _, loop_header = self._block("for")
        if not (loop_match := re.fullmatch(r"(\w+)\s+in\s+messages", loop_header)):
            raise TemplateError("the loop must read: for NAME in messages")
        self._fields = {loop_match[1]: _MESSAGE_FIELDS, "loop": _LOOP_FIELDS}
        loop_body, *_ = self._block("endfor")
        self._fields = {}
        tail, *_ = self._block()
        return head, loop_body, tail

    def _block(self, *end_tags: str) -> tuple[Block, str, str]:
        """Parse until one of ``end_tags`` or end of input. Return the block, tag keyword and remaining tag text."""
        steps = []
        while self._tokens:
            token = self._tokens.popleft()
            if not _TAG_PATTERN.fullmatch(token):
                if re.search(r"\{[{%#]", token):
                    raise TemplateError(f"a tag isn't closed in {token!r}")
                steps.append(Output(Constant(token)))
            elif token.startswith("{{"):
                steps.append(Output(self._expression(token[2:-2])))
            elif token.startswith("{%"):
                keyword, rest = re.fullmatch(
                    r"\s*(\w*)\s*(.*?)\s*", token[2:-2], re.DOTALL
                ).groups()
                if keyword in end_tags:
                    return Block(tuple(steps)), keyword, rest
                if keyword not in ("if", "generation"):
                    raise TemplateError(f"{token} isn't expected here")
                steps.append(
                    self._choice(rest)
                    if keyword == "if"
                    else Generation(self._block("endgeneration")[0])
                )
        if end_tags:
            raise TemplateError(f"the tag {end_tags[-1]} is missing")
        return Block(tuple(steps)), "", ""

    def _choice(self, test: str) -> Conditional:
        then, keyword, rest = self._block("elif", "else", "endif")
        if keyword == "elif":
            return Conditional(self._expression(test), then, self._choice(rest))
        return Conditional(
            self._expression(test),
            then,
            self._block("endif")[0] if keyword == "else" else Block(),
        )

    def _expression(self, source: str) -> Node:
        try:
            return self._convert(ast.parse(source.strip(), mode="eval").body)
        except SyntaxError as error:
            raise TemplateError(f"{source!r} isn't an expression") from error

    def _convert(self, node: ast.expr) -> Node:
        convert = self._convert
        match node:
            case ast.Constant(str() | int() as value):
                return Constant(value)
            case ast.Name(name) if name in self._constants:
                return Constant(self._constants[name])
            case ast.Attribute(ast.Name(object_name), name) | ast.Subscript(
                ast.Name(object_name), ast.Constant(name)
            ):
                if name in self._fields.get(object_name, ()):
                    return Variable(name)
            case ast.Call(ast.Name(name), [argument], []) if name in FUNCTIONS:
                return Call(FUNCTIONS[name], (convert(argument),))
            case ast.BinOp(left, op, right) | ast.Compare(left, [op], [right]) if (
                type(op) in _OPERATORS
            ):
                return Call(_OPERATORS[type(op)], (convert(left), convert(right)))
            case ast.UnaryOp(ast.Not(), operand):
                return Call(operator.not_, (convert(operand),))
            case ast.BoolOp(op, [first, *others]):
                rest = convert(
                    others[0] if len(others) == 1 else ast.BoolOp(op, others)
                )
                branches = (
                    (rest, Constant(False))
                    if isinstance(op, ast.And)
                    else (Constant(True), rest)
                )
                return Conditional(convert(first), *branches)
            case ast.IfExp(test, then, otherwise):
                return Conditional(convert(test), convert(then), convert(otherwise))
            case ast.Tuple(items) | ast.List(items):
                return Call(lambda *values: values, tuple(map(convert, items)))
        raise TemplateError(f"{ast.unparse(node)} isn't allowed in a template")
