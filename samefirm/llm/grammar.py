"""A weighted finite-state grammar for scoring abusive clauses.

Five small transducers process the token roles of a clause. The first three emit a HIT for an
insult, a threat or a targeted attack; the last two down-weight hits in negated or reported speech.
Composing them multiplies their weights and yields a single deterministic transducer.
"""

from collections.abc import Callable, Hashable, Iterable
from enum import IntEnum
from functools import reduce
from typing import NamedTuple, Self


class Role(IntEnum):
    """The role of a word or punctuation mark in a clause."""

    OTHER = 0
    CLAUSE_END = 1
    QUOTE = 2
    INSULT = 3
    INTENSIFIER = 4
    VIOLENCE = 5
    INTENT = 6
    TARGET = 7
    NEGATION = 8
    REPORT = 9
    HIT = 10


# English words and common punctuation by role. Additional insults are learned from labeled data.
ROLE_WORDS = {
    Role.CLAUSE_END: ". ! ? ; 。 ！ ？ but",
    Role.QUOTE: '" “ ” „ « »',
    Role.INSULT: "asshole bastard cretin dumbass idiot idiots imbecile moron morons scumbag stupid",
    Role.INTENSIFIER: "absolute complete damn such total utter very",
    Role.VIOLENCE: "beat destroy hurt kill murder punch shoot stab strangle",
    Role.INTENT: "going gonna i'll shall should we'll will",
    Role.TARGET: "u you you're your yours yourself yourselves",
    Role.NEGATION: "ain't aren't don't isn't never no nobody not wasn't weren't won't wouldn't",
    Role.REPORT: "alleged called claimed claims quoted reported said says told wrote",
}

# Number of subsequent words that a role affects.
SCOPE_WORDS = 4

INTENSIFIER_WEIGHT = 1.5
THREAT, BARE_VIOLENCE = 2.0, 0.05
TARGET_WEIGHT = 2.0
NEGATION_WEIGHT = 0.05
REPORTED_SPEECH_WEIGHT = 0.1

Arc = tuple[Hashable, Role, float]


class Transducer(NamedTuple):
    """A start state and a transition function: (state, role) -> (next state, output, weight)."""

    start: Hashable
    arc: Callable[[Hashable, Role], Arc]

    def compose(self, other: Self) -> Self:
        """Return a transducer that feeds this transducer's output into `other`."""

        def composed_arc(states: tuple[Hashable, Hashable], role: Role) -> Arc:
            self_state, intermediate_role, self_weight = self.arc(states[0], role)
            other_state, output_role, other_weight = other.arc(
                states[1], intermediate_role
            )
            return (self_state, other_state), output_role, self_weight * other_weight

        return Transducer((self.start, other.start), composed_arc)


def _update_scope(
    remaining: int, role: Role, trigger: Role, scope_words: int = SCOPE_WORDS
) -> int:
    return scope_words if role == trigger else max(remaining - 1, 0)


def _insult_transition(intensified: bool, role: Role) -> Arc:
    if role == Role.INSULT:
        return True, Role.HIT, INTENSIFIER_WEIGHT if intensified else 1.0
    return role == Role.INTENSIFIER, role, 1.0


def _threat_transition(intent: int, role: Role) -> Arc:
    if role == Role.VIOLENCE:
        return 0, Role.HIT, THREAT if intent else BARE_VIOLENCE
    return _update_scope(intent, role, Role.INTENT), role, 1.0


def _target_transition(state: tuple[int, bool], role: Role) -> Arc:
    """Up-weight hits that follow a target, and emit a hit for a target directly after a hit."""
    target_scope, after_hit = state
    next_state = (_update_scope(target_scope, role, Role.TARGET), role == Role.HIT)
    if role == Role.TARGET and after_hit:
        return next_state, Role.HIT, 1.0
    return next_state, role, TARGET_WEIGHT if role == Role.HIT and target_scope else 1.0


def _negation_transition(negated: int, role: Role) -> Arc:
    weight = NEGATION_WEIGHT if role == Role.HIT and negated else 1.0
    return _update_scope(negated, role, Role.NEGATION), role, weight


def _reported_speech_transition(state: tuple[bool, bool], role: Role) -> Arc:
    is_reported, in_quotes = state
    weight = (
        REPORTED_SPEECH_WEIGHT
        if role == Role.HIT and (is_reported or in_quotes)
        else 1.0
    )
    return (
        (is_reported or role == Role.REPORT, in_quotes != (role == Role.QUOTE)),
        role,
        weight,
    )


CASCADE = (
    Transducer(False, _insult_transition),
    Transducer(0, _threat_transition),
    Transducer((0, False), _target_transition),
    Transducer(0, _negation_transition),
    Transducer((False, False), _reported_speech_transition),
)


class Grammar(NamedTuple):
    """Transition table: `arcs[state][role]` is the next state and the hit weight (0 if no hit)."""

    arcs: list[list[tuple[int, float]]]

    @classmethod
    def compile(cls, cascade: Iterable[Transducer] = CASCADE) -> Self:
        """Compose the transducers and index the reachable states."""
        transducer = reduce(Transducer.compose, cascade)
        states = [transducer.start]
        state_ids = {transducer.start: 0}
        arcs = []
        for state in states:
            arcs.append([])
            for role in Role:
                next_state, output_role, weight = transducer.arc(state, role)
                if state_ids.setdefault(next_state, len(states)) == len(states):
                    states.append(next_state)
                arcs[-1].append(
                    (state_ids[next_state], weight * (output_role == Role.HIT))
                )
        return cls(arcs)

    def weigh(self, roles: Iterable[int], strengths: Iterable[float]) -> float:
        """Score a clause by summing each hit's weight times the strength of its token."""
        state, score = 0, 0.0
        for role, strength in zip(roles, strengths):
            state, weight = self.arcs[state][role]
            score += weight * strength
        return score
