"""A weighted finite-state grammar for detecting abusive clauses.

Five small transducers are composed into one state machine over word classes. The first two tag
insults and threats. The others weight each match by its context: whether the clause targets a
person, whether it is negated, and whether it is reported speech.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from functools import reduce
from typing import NamedTuple

from wearcast.llm.transducers import Arc, Transducer

# English words and punctuation by class. A trailing * matches any word with that prefix.
WORD_CLASSES = {
    "insult": """
        idiot* moron* stupid* imbecil* cretin* dumb dumbass fool fools loser losers clown clowns
        pathetic worthless useless disgusting ugly scum scumbag* trash garbage filth vermin jerk
        creep freak bastard* bitch* asshole*
    """,
    "harm": "kill murder hurt stab shoot strangle choke punch beat burn destroy hang torture die",
    "intent": "will shall gonna going should must deserve deserves hope go i'll we'll",
    "target": """
        you you're you'll your yours yourself yourselves u ur he's she's they're him her them
    """,
    "negation": """
        not no never nobody neither nor hardly isn't aren't wasn't weren't ain't don't doesn't
        didn't won't wouldn't shouldn't can't cannot
    """,
    "limit": "only just merely",
    "author": "i we i've we've",
    "report": "said says wrote writes told called claimed shouted posted reported quoted alleged",
    "quote": '" “ ” „ « »',
    "pause": ", ; : but because although",
    "stop": ". ! ?",
}
WORD, LINE, ABUSE = "word", "line", "abuse"
SYMBOLS = (*WORD_CLASSES, WORD, LINE, ABUSE)
CLAUSE_ENDS = frozenset({"quote", "pause", "stop", LINE})

# Word classes with per-term weights, mapped to the label of the arc that tags them.
WEIGHTED_CLASSES = {"insult": "insult", "harm": "threat"}

# Prior log weights of the arcs, before training on labelled data.
PRIOR_LOG_WEIGHTS = {
    "insult": 0.0,
    "threat": 0.0,
    "targeted": 1.0,
    "negated": -3.0,
    "reported": -2.0,
}

# Number of following words in the scope of an intent or negation word.
SCOPE_WORDS = 4

STEM_LENGTHS = range(3, 9)
WORD_CACHE_SIZE = 200_000

_TOKEN = re.compile(r"[^\W_]+(?:'[^\W_]+)?|[.!?,;:\"“”„«»\n]")

# Obfuscation patterns: leetspeak digits, and runs of three or more identical characters.
_LEETSPEAK_TABLE = str.maketrans("013457", "oieast")
_REPEATED_CHARS = re.compile(r"(.)\1\1+")


def _insult_transition(state: None, symbol: str) -> Arc:
    return Arc(state, ABUSE, ("insult",)) if symbol == "insult" else Arc(state, symbol)


def _threat_transition(reach: int, symbol: str) -> Arc:
    """Tag a harm verb as a threat in an intent word's scope or as a clause-initial imperative."""
    if symbol == "harm" and reach:
        return Arc(0, ABUSE, ("threat",))
    if symbol in CLAUSE_ENDS:
        return Arc(1, symbol)
    return Arc(SCOPE_WORDS if symbol == "intent" else max(reach - 1, 0), symbol)


def _targets(is_aimed: bool, symbol: str) -> Arc:
    """Emit the ``targeted`` weight at the end of a clause that refers to a person anywhere."""
    if symbol in CLAUSE_ENDS:
        return Arc(False, symbol, ("targeted",) * is_aimed)
    return Arc(is_aimed or symbol == "target", symbol)


def _negation_transition(reach: int, symbol: str) -> Arc:
    """Tag abuse as negated within the next few words after a negation in the same clause.

    Abusive terms do not count toward the scope length. A limiting adverb directly after the
    negation, as in "not only", cancels it.
    """
    if symbol == ABUSE and reach:
        return Arc(reach, symbol, ("negated",))
    if symbol in CLAUSE_ENDS or (symbol, reach) == ("limit", SCOPE_WORDS):
        return Arc(0, symbol)
    return Arc(SCOPE_WORDS if symbol == "negation" else max(reach - 1, 0), symbol)


def _reported_speech_transition(state: str, symbol: str) -> Arc:
    """Tag abuse that occurs in reported speech.

    Reported speech runs from a reporting verb to the end of the sentence, or from a quotation mark
    to the next one or the end of the line. Text after "I said" is still attributed to the author.
    """
    if symbol == "quote":
        return Arc("own" if state == "quoted" else "quoted", symbol)
    if (symbol, state) == ("author", "own"):
        return Arc("author", symbol)
    if symbol == LINE or state == "author" or (symbol, state) == ("stop", "told"):
        return Arc("own", symbol)
    if (symbol, state) == ("report", "own"):
        return Arc("told", symbol)
    return Arc(state, symbol, ("reported",) * (symbol == ABUSE and state != "own"))


def build_cascade() -> list[Transducer]:
    """Build the five transducers, each of which consumes the previous one's output."""
    initial_states = {
        _insult_transition: None,
        _threat_transition: 1,
        _targets: False,
        _negation_transition: 0,
        _reported_speech_transition: "own",
    }
    return [
        Transducer.of(transition, state, SYMBOLS)
        for transition, state in initial_states.items()
    ]


def tokenize(text: str) -> list[str]:
    """Split text into lowercase word and punctuation tokens, ending with a newline token."""
    return _TOKEN.findall(text.lower().replace("’", "'") + "\n")


def candidate_terms(word: str) -> list[str]:
    """Return the terms that could match a word: the word itself and its wildcard prefixes."""
    return [
        word,
        *(word[:length] + "*" for length in STEM_LENGTHS if length <= len(word)),
    ]


def normalized_spellings(word: str) -> list[str]:
    """Return candidate spellings with leetspeak decoded and repeated characters collapsed."""
    if word.isalpha() and not _REPEATED_CHARS.search(word):
        return []
    decoded = word if word.isdigit() else word.translate(_LEETSPEAK_TABLE)
    return [
        _REPEATED_CHARS.sub(replacement, decoded) for replacement in (r"\1", r"\1\1")
    ]


def seed_terms() -> list[str]:
    """Return the built-in insults and harm verbs, which require no labelled data."""
    return [term for name in WEIGHTED_CLASSES for term in WORD_CLASSES[name].split()]


class Clause(NamedTuple):
    """A matched clause: its text, and each abusive term with the weight labels on its path."""

    text: str
    matches: list[tuple[str, tuple[str, ...]]]


class Grammar:
    """The composed transducer, using the built-in word classes and any additional ``insults``."""

    def __init__(self, insults: Collection[str] = ()):
        self._machine = reduce(Transducer.then, build_cascade())
        lexicon = {
            term: name for name, terms in WORD_CLASSES.items() for term in terms.split()
        }
        self._classes = dict.fromkeys(insults, "insult") | lexicon | {"\n": LINE}
        self._symbols: dict[str, str] = {}

    def _terms(self, token: str) -> list[str]:
        """Return a token's matching terms, falling back to abusive terms after normalization."""
        if terms := [term for term in candidate_terms(token) if term in self._classes]:
            return terms
        candidates = (
            term
            for word in normalized_spellings(token)
            for term in candidate_terms(word)
        )
        return sorted(
            {term for term in candidates if self._classes.get(term) in WEIGHTED_CLASSES}
        )

    def _classify(self, token: str) -> str:
        if len(self._symbols) >= WORD_CACHE_SIZE:
            self._symbols.clear()
        terms = self._terms(token)
        self._symbols[token] = symbol = self._classes[terms[0]] if terms else WORD
        return symbol

    def clauses(self, tokens: list[str]) -> Iterator[Clause]:
        """Yield the clauses that contain an insult or a threat."""
        symbols = [
            self._symbols.get(token) or self._classify(token) for token in tokens
        ]
        if not any(name in symbols for name in WEIGHTED_CLASSES):
            return
        start, pending_matches = 0, []
        for index, (_, output, weights) in enumerate(self._machine.path(symbols)):
            if output == ABUSE:
                pending_matches += [
                    (term, weights) for term in self._terms(tokens[index])
                ]
            elif output in CLAUSE_ENDS:
                if pending_matches:
                    matches = [
                        (term, term_weights + weights)
                        for term, term_weights in pending_matches
                    ]
                    yield Clause(" ".join(tokens[start:index]), matches)
                start, pending_matches = index + 1, []
