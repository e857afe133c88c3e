"""Chat template compiler: fold constants, then compile the AST into nested Python closures.

Templates are sandboxed by the restricted language. They can only access strings, numbers and booleans through a fixed
set of names, call the operations below, and run a single loop. Nothing is passed to ``eval`` or ``getattr``.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from playlens.llm.escaping import can_escape, escape
from playlens.llm.template_syntax import (
    Assignment,
    Block,
    Branch,
    Constant,
    Expression,
    Generation,
    Loop,
    Operation,
    Output,
    Statement,
    TemplateError,
    Variable,
    parse,
)

Scope = dict[str, object]
Operations = Mapping[str, Callable]


def _to_text(value: object) -> str:
    return "" if value is None else str(value)


OPERATIONS: Operations = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "+": operator.add,
    "-": operator.sub,
    "%": lambda left, right: int(left) % int(right),
    "~": lambda left, right: _to_text(left) + _to_text(right),
    "in": lambda substring, text: _to_text(substring) in _to_text(text),
    "not": operator.not_,
    "|trim": lambda value: _to_text(value).strip(),
    "|lower": lambda value: _to_text(value).lower(),
    "|upper": lambda value: _to_text(value).upper(),
    "|capitalize": lambda value: _to_text(value).capitalize(),
    "|length": lambda value: len(_to_text(value)),
    "|replace": lambda value, old, new: _to_text(value).replace(
        _to_text(old), _to_text(new)
    ),
}
# Index of the operand that each short-circuit operation returns when its first operand is (falsy, truthy).
_SHORT_CIRCUIT_OPERANDS = {"if": (2, 1), "and": (0, 1), "or": (1, 0)}


@dataclass
class RenderBuffer:
    """Accumulates rendered text and the spans, in code points, that a model is trained to generate."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    generated: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


RenderStep = Callable[[Scope, RenderBuffer], None]


@dataclass(frozen=True)
class ChatTemplate:
    """A compiled template: the constant-folded ``tree`` and closures for the prologue, loop body and epilogue."""

    tree: Block
    turn_name: str
    opening: RenderStep
    turn: RenderStep
    closing: RenderStep

    def render(
        self,
        turns: Sequence[tuple[str, str]],
        start_index: int = 0,
        total_turns: int | None = None,
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render ``turns`` of (role, content) and return the text and its generation spans.

        ``turns`` may be a slice, starting at ``start_index``, of a conversation with ``total_turns`` turns.
        Concatenating the rendered slices gives the same text as rendering the full conversation.
        """
        total_turns = len(turns) if total_turns is None else total_turns
        scope, buffer = {}, RenderBuffer()
        self.opening(scope, RenderBuffer() if start_index else buffer)
        for index, (role, content) in enumerate(turns, start_index):
            self.turn(
                scope | _turn_scope(self.turn_name, role, content, index, total_turns),
                buffer,
            )
        if start_index + len(turns) == total_turns:
            self.closing(scope, buffer)
        return "".join(buffer.pieces), buffer.generated


def compile_template(
    source: str, controls: Sequence[str] = (), **constants: str | int | bool | None
) -> ChatTemplate:
    """Compile ``source``, which must contain exactly one top-level loop over ``messages``.

    The ``escape`` filter escapes the control strings in ``controls`` and any passed as arguments. ``constants`` are
    exposed as template variables. Unknown names and filters raise at compile time, before any data is read.
    """
    if not all(map(can_escape, controls)):
        raise TemplateError(
            "a control string must not be empty or look like a part of an escape"
        )
    operations = {
        **OPERATIONS,
        "|escape": lambda value, *extra: escape(_to_text(value), (*controls, *extra)),
    }
    tree = _fold_block(parse(source), dict(constants), operations)
    loop_idxs = [i for i, statement in enumerate(tree) if isinstance(statement, Loop)]
    if len(loop_idxs) != 1:
        raise TemplateError(
            "a template loops over messages exactly once, at its top level"
        )
    loop, names = tree[loop_idxs[0]], set()
    prologue = _compile_block(tree[: loop_idxs[0]], names, operations)
    body = _compile_block(loop.body, names | _turn_scope(loop.name).keys(), operations)
    return ChatTemplate(
        tree,
        loop.name,
        prologue,
        body,
        _compile_block(tree[loop_idxs[0] + 1 :], names, operations),
    )


def _turn_scope(
    loop_var: str,
    role: str = "",
    content: str = "",
    index: int = 0,
    total_turns: int = 0,
) -> Scope:
    return {
        f"{loop_var}.role": role,
        f"{loop_var}.content": content,
        "loop.index0": index,
        "loop.index": index + 1,
        "loop.first": index == 0,
        "loop.last": index == total_turns - 1,
        "loop.length": total_turns,
    }


def _fold_block(block: Block, constants: Scope, operations: Operations) -> Block:
    """Fold constants, eliminate dead branches and merge adjacent literal outputs. Updates ``constants`` in place."""
    result: list[Statement] = []
    for statement in block:
        for folded in _fold_statement(statement, constants, operations):
            match result[-1:], folded:
                case _, Output(Constant("" | None)):
                    pass
                case [Output(Constant(previous))], Output(Constant(current)):
                    result[-1] = Output(
                        Constant(_to_text(previous) + _to_text(current))
                    )
                case _:
                    result.append(folded)
    return tuple(result)


def _fold_statement(
    statement: Statement, constants: Scope, operations: Operations
) -> Iterator[Statement]:
    match statement:
        case Output(expr):
            yield Output(_fold_expression(expr, constants, operations))
        case Assignment(name, expr):
            expr = _fold_expression(expr, constants, operations)
            if isinstance(expr, Constant):
                constants[name] = expr.value
            else:
                constants.pop(name, None)
                yield Assignment(name, expr)
        case Generation(body):
            yield Generation(_fold_block(body, constants, operations))
        case Loop(name, body):
            yield Loop(name, _fold_block(body, dict(constants), operations))
        case Branch(condition, then_block, else_block):
            condition = _fold_expression(condition, constants, operations)
            if isinstance(condition, Constant):
                yield from _fold_block(
                    then_block if condition.value else else_block, constants, operations
                )
            else:
                yield Branch(
                    condition,
                    *_fold_branches((then_block, else_block), constants, operations),
                )


def _fold_branches(
    branches: Sequence[Block], constants: Scope, operations: Operations
) -> list[Block]:
    """Fold a runtime conditional. Constants equal in both branches are kept; the rest become per-branch assignments."""
    left, right = scopes = [dict(constants), dict(constants)]
    folded = [
        _fold_block(branch, scope, operations)
        for branch, scope in zip(branches, scopes)
    ]
    constants.clear()
    constants.update(
        {
            name: val
            for name, val in left.items()
            if name in right and repr(right[name]) == repr(val)
        }
    )
    return [
        branch
        + tuple(
            Assignment(name, Constant(val))
            for name, val in scope.items()
            if name not in constants
        )
        for branch, scope in zip(folded, scopes)
    ]


def _fold_expression(
    expr: Expression, constants: Scope, operations: Operations
) -> Expression:
    match expr:
        case Variable(name) if name in constants:
            return Constant(constants[name])
        case Operation(name, operands):
            if name not in operations and name not in _SHORT_CIRCUIT_OPERANDS:
                raise TemplateError(f"unknown filter {name[1:]!r}")
            operands = tuple(
                _fold_expression(operand, constants, operations) for operand in operands
            )
            if name in _SHORT_CIRCUIT_OPERANDS and isinstance(operands[0], Constant):
                return operands[_SHORT_CIRCUIT_OPERANDS[name][bool(operands[0].value)]]
            if not all(isinstance(operand, Constant) for operand in operands):
                return Operation(name, operands)
            try:
                return Constant(
                    operations[name](*(operand.value for operand in operands))
                )
            except (TypeError, ValueError, ArithmeticError) as error:
                raise TemplateError(f"cannot apply {name!r}: {error}") from error
    return expr


def _compile_block(
    block: Block, names: set[str], operations: Operations, generating: bool = False
) -> RenderStep:
    """Compile a block into one closure. ``names`` holds the variables in scope and is updated with any it assigns."""
    steps = [
        _compile_statement(statement, names, operations, generating)
        for statement in block
    ]

    def render_block(scope: Scope, buffer: RenderBuffer) -> None:
        for step in steps:
            step(scope, buffer)

    return steps[0] if len(steps) == 1 else render_block


def _compile_statement(
    statement: Statement, names: set[str], operations: Operations, generating: bool
) -> RenderStep:
    match statement:
        case Output(Constant(value)):
            text = _to_text(value)
            return lambda scope, buffer: buffer.write(text)
        case Output(value):
            evaluate = _compile_expression(value, names, operations)
            return lambda scope, buffer: buffer.write(_to_text(evaluate(scope)))
        case Assignment(name, value):
            evaluate = _compile_expression(value, names, operations)
            names.add(name)
            return lambda scope, buffer: scope.update({name: evaluate(scope)})
        case Branch(condition, then_block, else_block):
            evaluate = _compile_expression(condition, names, operations)
            if_true, if_false = (
                _compile_block(b, names, operations, generating)
                for b in (then_block, else_block)
            )
            return lambda scope, buffer: (if_true if evaluate(scope) else if_false)(
                scope, buffer
            )
        case Generation(body) if not generating:
            render_body = _compile_block(body, names, operations, generating=True)

            def render_generation(scope: Scope, buffer: RenderBuffer) -> None:
                start = buffer.length
                render_body(scope, buffer)
                if buffer.length > start:
                    buffer.generated.append((start, buffer.length))

            return render_generation
    raise TemplateError(
        "loops stand at the top level, and generation blocks do not nest"
    )


def _compile_expression(
    expr: Expression, names: set[str], operations: Operations
) -> Callable[[Scope], object]:
    match expr:
        case Constant(constant):
            return lambda scope: constant
        case Variable(name):
            if name not in names:
                raise TemplateError(f"unknown name {name!r}")
            return lambda scope: scope.get(name)
    evaluators = [
        _compile_expression(operand, names, operations) for operand in expr.operands
    ]
    match expr.name, evaluators:
        case "if", (condition, if_true, if_false):
            return lambda scope: if_true(scope) if condition(scope) else if_false(scope)
        case "and", (left, right):
            return lambda scope: left(scope) and right(scope)
        case "or", (left, right):
            return lambda scope: left(scope) or right(scope)
    operation = operations[expr.name]
    return lambda scope: operation(*[evaluate(scope) for evaluate in evaluators])
