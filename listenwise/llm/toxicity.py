"""Scores how toxic a text is by matching clauses, not single words.

Method: a weighted finite-state grammar. A first transducer maps each word to a sign: an insult, a
threat, a target (whom it is said to), a negation, a word of reported speech, or anything else. Small
transducers for insults, threats, negation, reported speech and targets read these signs and are composed into
one machine, whose output says what a clause does and how it is meant. Each clause counts once, as the
strongest thing it says. The insults of the first transducer are stems learned from labelled texts, and the
weights of the clauses are fitted around stated beginnings.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import reduce
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pandas_udf

from listenwise.llm.learning import fit_logistic, labelled_sample, sigmoid

# Words that shape a clause, in English, German, French and Spanish.
TARGETS = "you your you're he she they du dich dir ihr sie euch tu toi te vous tú ti usted ustedes eres".split()
NEGATIONS = "not never no isn't aren't nicht nie kein keine pas jamais nunca jamás".split()
REPORTS = "said says called wrote quoted sagte nannte schrieb dit écrit appelé dijo llamó escribió".split()
THREATS = "kill hurt destroy beat shoot stab burn töten schlagen tuer tuerai frapper matar golpear".split()

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)
CLAUSE_END = re.compile(r"[.!?;:\n]+")
_WORD_EDGES = ".,;:!?\"'()[]{}*#$%&|<>-–—«»¡¿"
STEM_LENGTHS = range(3, 9)
# A stem must stand in this many toxic texts of the sample and in this share of them, and in at most
# one clean text per ten toxic ones.
MIN_TOXIC_TEXTS = 3
MIN_TOXIC_SHARE = 0.02
CLEAN_PER_TOXIC = 0.1
CACHE_WORDS = 500_000


@dataclass(frozen=True)
class Transducer:
    """States 0..n-1, starting at 0: ``steps[state][sign]`` is the next state, ``says[state][sign]`` what is put out."""

    steps: tuple[tuple[int, ...], ...]
    says: tuple[tuple[frozenset[str], ...], ...]


def _says(sign: int, meaning: str) -> Transducer:
    """Puts out ``meaning`` at each ``sign``."""
    return Transducer(((0,) * 6,), (tuple(frozenset([meaning] if s == sign else ()) for s in range(6)),))


def _qualifies(sign: int, words: int, matters: tuple[int, ...], meaning: str) -> Transducer:
    """Puts out ``meaning`` at signs that matter, for the given number of words after ``sign``."""
    states = range(words + 1)
    return Transducer(
        tuple(tuple(words if s == sign else max(0, left - 1) for s in range(6)) for left in states),
        tuple(tuple(frozenset([meaning] if left and s in matters else ()) for s in range(6)) for left in states),
    )


def compose(a: Transducer, b: Transducer) -> Transducer:
    """The machine that runs both on the same signs and puts out what either does."""
    width = len(b.steps)
    pairs = list(product(range(len(a.steps)), range(width)))
    return Transducer(
        tuple(tuple(a.steps[i][s] * width + b.steps[j][s] for s in range(6)) for i, j in pairs),
        tuple(tuple(a.says[i][s] | b.says[j][s] for s in range(6)) for i, j in pairs),
    )


_HARM = (INSULT, THREAT)
# A negation reaches three words, reported speech twelve. A target is within four words, on either side.
GRAMMAR = reduce(compose, (
    _says(INSULT, "insult"),
    _says(THREAT, "threat"),
    _qualifies(NEGATION, 3, _HARM, "negated"),
    _qualifies(REPORT, 12, _HARM, "reported"),
    _qualifies(TARGET, 4, _HARM, "aimed"),
    _qualifies(INSULT, 4, (TARGET,), "aimed insult"),
    _qualifies(THREAT, 4, (TARGET,), "aimed threat"),
))

# What a clause of each kind adds to the log-odds before any learning, the strongest kind first. The last entry
# is for the share of a text's clauses that insult or threaten.
PRIOR = {"aimed insult": 6.0, "aimed threat": 6.0, "insult": 3.0, "softened": 0.5, "share": 2.0}
KINDS = tuple(PRIOR)[:-1]
PRIOR_INTERCEPT = -3.0


def clause_kind(signs: bytes) -> str | None:
    """The strongest thing that a clause says; None if it holds no insult, and no threat to anyone.

    What is negated or reported is softened, whether it is aimed at someone or not.
    """
    state, found = 0, set()
    for sign in signs:
        said = GRAMMAR.says[state][sign]
        state = GRAMMAR.steps[state][sign]
        if said & {"negated", "reported"}:
            found.add("softened")
        elif "insult" in said:
            found.add("aimed insult" if "aimed" in said else "insult")
        elif "threat" in said:
            found.add("aimed threat" if "aimed" in said else "threat")
        elif said and "softened" not in found:
            found |= said
    return next((kind for kind in KINDS if kind in found), None)


@dataclass(frozen=True)
class ToxicityModel:
    stems: frozenset[str]
    weights: tuple[float, ...]

    def scorer(self) -> "_Scorer":
        return _Scorer(self)


class _Scorer(dict):
    """Maps a raw word to its sign, remembering words seen; scores texts with the composed grammar."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self._stems, self._weights = model.stems, np.array(model.weights)
        self._known = {w: s for s, ws in ((TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS), (THREAT, THREATS)) for w in ws}

    def __missing__(self, raw: str) -> int:
        if len(self) >= CACHE_WORDS:
            self.clear()
        word = raw.strip(_WORD_EDGES).lower()
        sign = self._known.get(word, OTHER)
        if any(s in self._stems for s in _stems_of(word)):
            sign = INSULT
        self[raw] = sign
        return sign

    def features(self, text: str) -> list[float]:
        """Clauses of each kind (logarithm of one more), and the share of clauses with an unsoftened one."""
        signs = set(map(self.__getitem__, text.split()))
        if INSULT not in signs and THREAT not in signs:
            return [0.0] * len(PRIOR)
        clauses = [c for c in map(str.split, CLAUSE_END.split(text)) if c]
        found = Counter(clause_kind(bytes(map(self.__getitem__, c))) for c in clauses)
        harmful = sum(found[kind] for kind in KINDS if kind != "softened")
        return [*(float(np.log1p(found[kind])) for kind in KINDS), harmful / len(clauses)]

    def score(self, text: str | None) -> float:
        x = self.features(text or "")
        return float(sigmoid(np.dot(x, self._weights[:-1]) + self._weights[-1]))


def _stems_of(word: str) -> list[str]:
    """The word's beginnings, each marked as open, and the whole word."""
    return [word[:n] + "~" for n in STEM_LENGTHS if len(word) > n] + [word]


def _learn_stems(texts: pd.Series, toxic: np.ndarray) -> frozenset[str]:
    """Stems that toxic texts share and clean texts lack, each as long as the texts allow."""
    seen = (Counter(), Counter())
    for text, label in zip(texts, toxic):
        words = {w.strip(_WORD_EDGES).lower() for w in text.split()}.difference(TARGETS, NEGATIONS, REPORTS, THREATS)
        seen[int(label)].update({s for w in words if len(w) > 2 and w.isalpha() for s in _stems_of(w)})
    n_toxic, n_clean = max(1, int(toxic.sum())), max(1, int((1 - toxic).sum()))
    good = {
        s for s, n in seen[1].items()
        if n >= max(MIN_TOXIC_TEXTS, MIN_TOXIC_SHARE * n_toxic) and seen[0][s] <= CLEAN_PER_TOXIC * n
        # Chance alone gives a rare stem a few toxic texts: it must be far more common than among clean ones.
        and n / n_toxic > 16 * (seen[0][s] + 0.5) / n_clean
    }
    # Where nearly all texts with a stem have the same longer one, that one says it: "trash", not "tra".
    precise = set(good)
    for s in sorted(good, key=len, reverse=True):
        shorter = s.rstrip("~")[: min(len(s.rstrip("~")) - 1, STEM_LENGTHS[-1])] + "~"
        if shorter in good and seen[1][s] >= 0.95 * seen[1][shorter]:
            precise.discard(shorter)
    return frozenset(s for s in precise if not any(b in precise for b in _stems_of(s.rstrip("~"))[:-1] if b != s))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from a bounded sample of ``docs`` (doc_id, text) with ``labels`` (doc_id, label; 1 is toxic).

    Without rows of both labels the grammar keeps its stated weights and knows no insult.
    """
    prior = np.array([*PRIOR.values(), PRIOR_INTERCEPT])
    sample = labelled_sample(docs, labels)
    y = sample["label"].to_numpy(dtype=float)
    if len(set(y)) < 2:
        return ToxicityModel(frozenset(), tuple(prior))
    stems = _learn_stems(sample["text"], y)
    scorer = ToxicityModel(stems, tuple(prior)).scorer()
    x = np.array([scorer.features(t) for t in sample["text"]])
    return ToxicityModel(stems, tuple(fit_logistic(x, y, penalty=2.0, prior=prior)))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of each whole text; a null text scores like an empty one, close to 0."""

    @pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        scorer = model.scorer()
        return pd.Series([scorer.score(t) for t in texts], dtype="float64")

    return score(text)
