"""Grammar for abusive clauses, built by composing five small transducers.

The first two rewrite word classes into matches. The other three pass symbols through unchanged and
weight each match by its context: target, negation and reported speech.
"""

from enum import IntEnum, auto
from functools import cache, reduce

from cargolake.llm.toxicity.transducers import Arc, Transducer


class Symbol(IntEnum):
    """The grammar's alphabet: word classes and the two match types."""

    WORD = auto()
    INSULT = auto()
    VIOLENCE = auto()
    INTENT = auto()
    TARGET = auto()
    SPEAKER = auto()
    NEGATOR = auto()
    SAYING = auto()
    LINK = auto()
    QUOTE = auto()
    PAUSE = auto()
    STOP = auto()
    LINE_END = auto()
    ABUSE = auto()
    THREAT = auto()


MATCHES = frozenset({Symbol.ABUSE, Symbol.THREAT})
CLAUSE_ENDS = frozenset({Symbol.STOP, Symbol.LINE_END})

# Multipliers applied to the weight of a match.
_STACKED = 1.5
_INTENDED = 3.0
_UNINTENDED = 0.6
_AIMED = 3.0
_DENIED = 0.05
_REPORTED = 0.1


def _insult_transition(after_insult: bool, symbol: Symbol) -> Arc:
    """Emit ``ABUSE`` for an insult, with a higher weight for consecutive insults."""
    if symbol is Symbol.INSULT:
        return Arc(True, Symbol.ABUSE, _STACKED if after_insult else 1.0)
    return Arc(after_insult and symbol is Symbol.PAUSE, symbol)


def _threat_transition(seen: tuple[bool, bool], symbol: Symbol) -> Arc:
    """Emit ``THREAT`` when a violent verb has a person as its object, e.g. "(will) hurt you"."""
    has_intent, has_violence = seen
    if symbol is Symbol.TARGET and has_violence:
        return Arc(
            (False, False), Symbol.THREAT, _INTENDED if has_intent else _UNINTENDED
        )
    if symbol in (Symbol.INTENT, Symbol.VIOLENCE):
        return Arc(
            (has_intent or symbol is Symbol.INTENT, symbol is Symbol.VIOLENCE), symbol
        )
    return Arc(
        seen if symbol in (Symbol.LINK, Symbol.NEGATOR) else (False, False), symbol
    )


def _target_transition(addressed: bool, symbol: Symbol) -> Arc:
    """Upweight abuse separated from a person only by linking words: "you are such an idiot"."""
    if symbol in (Symbol.ABUSE, Symbol.LINK, Symbol.NEGATOR, Symbol.PAUSE):
        return Arc(
            addressed, symbol, _AIMED if addressed and symbol is Symbol.ABUSE else 1.0
        )
    return Arc(symbol is Symbol.TARGET, symbol)


def _negation_transition(denied: bool, symbol: Symbol) -> Arc:
    """Downweight negated matches.

    Negation scope ends at the next ordinary word, pause or clause end. Double negation cancels out.
    """
    if symbol is Symbol.NEGATOR:
        return Arc(not denied, symbol)
    if symbol in MATCHES:
        return Arc(denied, symbol, _DENIED if denied else 1.0)
    return Arc(
        denied and symbol not in (Symbol.WORD, Symbol.PAUSE, *CLAUSE_ENDS), symbol
    )


def _reported_speech_transition(state: tuple[bool, bool, bool], symbol: Symbol) -> Arc:
    """Downweight matches in quotations or reported speech (after "said", but not "I said")."""
    quoted, reported, first_person = state
    if symbol is Symbol.QUOTE:
        return Arc((not quoted, reported and not quoted, False), symbol)
    if symbol in CLAUSE_ENDS:
        return Arc((quoted and symbol is Symbol.STOP, False, False), symbol)
    reported = reported or (symbol is Symbol.SAYING and not first_person)
    first_person = symbol is Symbol.SPEAKER or (
        first_person and symbol in (Symbol.LINK, Symbol.INTENT)
    )
    weight = _REPORTED if symbol in MATCHES and (quoted or reported) else 1.0
    return Arc((quoted, reported, first_person), symbol, weight)


def build_transducers() -> list[Transducer]:
    """Build the insult, threat, target, negation and reported-speech transducers, in that order."""
    initial_states = {
        _insult_transition: False,
        _threat_transition: (False, False),
        _target_transition: False,
        _negation_transition: False,
        _reported_speech_transition: (False, False, False),
    }
    return [
        Transducer.from_rule(rule, state, list(Symbol))
        for rule, state in initial_states.items()
    ]


@cache
def clause_grammar() -> Transducer:
    """Compose the transducers from :func:`build_transducers` into a single transducer."""
    return reduce(Transducer.compose, build_transducers())
