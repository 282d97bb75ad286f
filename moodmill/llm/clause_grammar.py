"""A grammar of abusive clauses, composed from five small weighted finite-state transducers.

A transducer maps its state and an input role to the next state, an output role, and the names of the
weights on that arc. Composition feeds each transducer's output to the next and multiplies the weights.
Weights are kept symbolic so that they can be fitted without rescanning the texts.
"""

from collections.abc import Callable, Hashable
from dataclasses import dataclass
from enum import IntEnum, auto
from functools import reduce
from typing import NamedTuple


class Role(IntEnum):
    """A token's role in its clause. ``AIMED_INSULT`` and ``MATCH`` are only emitted by transducers."""

    WORD = 0
    INSULT = auto()
    HARM = auto()
    INTENT = auto()
    TARGET = auto()
    NEGATION = auto()
    SPEAKER = auto()
    REPORT = auto()
    QUOTE = auto()
    CONTRAST = auto()
    CLAUSE_END = auto()
    SENTENCE_END = auto()
    AIMED_INSULT = auto()
    MATCH = auto()


BOUNDARY_ROLES = (Role.CONTRAST, Role.CLAUSE_END, Role.SENTENCE_END)
# Scope of a target, intent or negation, as the number of following tokens in the same clause.
SCOPE_TOKENS = 4

# Initial weights, used before fitting on labelled data.
DEFAULT_WEIGHTS = {
    "insult": 1.0,
    "aimed": 2.0,
    "piled_on": 0.7,
    "harm": 1.0,
    "intended": 3.0,
    "negated": 0.02,
    "reported": 0.03,
}

Arc = tuple[Hashable, Role, tuple[str, ...]]


class Transducer(NamedTuple):
    """A deterministic finite-state transducer."""

    start: Hashable
    step: Callable[[Hashable, Role], Arc]


def _update_scope(reach: int, role: Role, trigger_role: Role) -> int:
    return (
        SCOPE_TOKENS
        if role == trigger_role
        else 0 if role in BOUNDARY_ROLES else max(0, reach - 1)
    )


def _target_transition(reach: int, role: Role) -> Arc:
    """Mark an insult within a target's scope as targeted, e.g. "you are such an idiot"."""
    return (
        _update_scope(reach, role, Role.TARGET),
        Role.AIMED_INSULT if reach and role == Role.INSULT else role,
        (),
    )


def _insult_transition(insulting: bool, role: Role) -> Arc:
    """Emit a match for each insult, adding the ``piled_on`` weight to all but the first in a clause."""
    if role in (Role.INSULT, Role.AIMED_INSULT):
        return (
            True,
            Role.MATCH,
            ("insult",)
            + ("aimed",) * (role == Role.AIMED_INSULT)
            + ("piled_on",) * insulting,
        )
    return insulting and role not in BOUNDARY_ROLES, role, ()


def _threat_transition(state: tuple[int, int], role: Role) -> Arc:
    """Harm counts only with a target within two tokens, and more so after an intent: "I will hurt you"."""
    intent_scope, harm_scope = state
    if harm_scope and role == Role.TARGET:
        return (0, 0), Role.MATCH, ("harm",) + ("intended",) * bool(intent_scope)
    return (
        (
            _update_scope(intent_scope, role, Role.INTENT),
            min(2, _update_scope(harm_scope, role, Role.HARM)),
        ),
        role,
        (),
    )


def _negation_transition(reach: int, role: Role) -> Arc:
    """Mark a match within a negation's scope as negated, e.g. "you are not an idiot"."""
    return (
        _update_scope(reach, role, Role.NEGATION),
        role,
        ("negated",) * bool(reach and role == Role.MATCH),
    )


def _reported_speech_transition(state: str, role: Role) -> Arc:
    """Mark matches after a reporting verb as reported speech, up to a closing quote, contrast word or sentence end.

    First-person attribution does not count as reported speech, e.g. "I said you are an idiot".
    """
    if state == "quoting":
        next_state = "own" if role == Role.QUOTE else state
    elif state == "reporting":
        next_state = {
            Role.QUOTE: "quoting",
            Role.CONTRAST: "own",
            Role.SENTENCE_END: "own",
        }.get(role, state)
    elif role == Role.SPEAKER:
        next_state = "speaking"
    else:
        next_state = "reporting" if (state, role) == ("own", Role.REPORT) else "own"
    return (
        next_state,
        role,
        ("reported",) * (state in ("reporting", "quoting") and role == Role.MATCH),
    )


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Return a transducer that runs ``second`` on the output of ``first``."""

    def step(state: tuple, role: Role) -> Arc:
        first_state, intermediate_role, first_weights = first.step(state[0], role)
        second_state, output_role, second_weights = second.step(
            state[1], intermediate_role
        )
        return (first_state, second_state), output_role, first_weights + second_weights

    return Transducer((first.start, second.start), step)


@dataclass(frozen=True)
class Grammar:
    """A transition table: ``arcs[state][role]`` holds the next state and an index into ``readings`` (``None`` if no match).

    Each entry in ``readings`` names the weights whose product scores a match. Every sentence starts in state 0.
    """

    arcs: tuple[tuple[tuple[int, int | None], ...], ...]
    readings: tuple[tuple[str, ...], ...]

    @classmethod
    def compile(cls, transducer: Transducer) -> "Grammar":
        """Build the transition table by enumerating the reachable states and their weight combinations."""
        states = [transducer.start]
        reading_ids = {}
        arcs = []
        for state in states:
            row = []
            for role in range(Role.SENTENCE_END + 1):
                next_state, output_role, weights = transducer.step(state, Role(role))
                if next_state not in states:
                    states.append(next_state)
                reading_id = (
                    reading_ids.setdefault(weights, len(reading_ids))
                    if output_role == Role.MATCH
                    else None
                )
                row.append((states.index(next_state), reading_id))
            arcs.append(tuple(row))
        return cls(tuple(arcs), tuple(reading_ids))


def build_abuse_grammar() -> Grammar:
    """Compose and compile the target, insult, threat, negation and reported-speech transducers."""
    cascade = [
        Transducer(0, _target_transition),
        Transducer(False, _insult_transition),
        Transducer((0, 0), _threat_transition),
        Transducer(0, _negation_transition),
        Transducer("own", _reported_speech_transition),
    ]
    return Grammar.compile(reduce(compose, cascade))
