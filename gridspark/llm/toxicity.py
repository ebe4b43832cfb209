"""Score texts for toxicity with a weighted finite-state grammar.

Words are read as symbols: insults, threats, targets (people addressed),
negations and words of reported speech.  Small weighted transducers, one for
each of these, are composed into one machine.  It reads a clause at a time and
scores the insults and threats in it by what stands around them: "you idiot"
counts more than "he said idiot", "not an idiot" less.

Which words insult is learned from labelled texts, as word beginnings that occur
almost only in toxic ones; so are the weights that turn clause scores into a
probability.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from gridspark.llm.storage import releasing

LABELLED_TEXTS = 12_000
STEM_LENGTHS = (4, 5, 6, 7, 8)
PUREST = 0.85
MOST_STEMS = 5_000
TOKEN = re.compile(r"[^\W\d_]+|[.!?;:\n]")

INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER = range(6)
CUES = {
    THREAT: "kill hurt destroy beat shoot stab burn töten umbringen verletzen tuer frapper blesser matar golpear herir",
    TARGET: "you your yours yourself he she they him her them du dich dir ihr euch tu toi te vous tú ti usted ustedes",
    NEGATION: "not no never neither nor nicht kein keine nie pas jamais aucun nunca ni ningún",
    REPORT: "said says wrote writes reported quoted sagte schrieb dit écrit dijo escribió",
}
CUE_OF = {word: symbol for symbol, listed in CUES.items() for word in listed.split()}


@dataclass(frozen=True)
class Transducer:
    """``step[state, symbol]`` is the next state and a factor on the symbol's weight; state 0 starts."""

    states: int
    step: dict[tuple[int, int], tuple[int, float]]

    def compose(self, other: Transducer) -> Transducer:
        """Both machines side by side; factors multiply."""
        step = {}
        for a in range(self.states):
            for b in range(other.states):
                for symbol in range(OTHER + 1):
                    (to_a, x), (to_b, y) = self.step[a, symbol], other.step[b, symbol]
                    step[a * other.states + b, symbol] = (to_a * other.states + to_b, x * y)
        return Transducer(self.states * other.states, step)


def near(cue: int, reach: int, factor: float, on=(INSULT, THREAT)) -> Transducer:
    """Multiplies the weight of ``on`` symbols within ``reach`` words after ``cue``."""
    return Transducer(reach + 1, {
        (state, symbol): (reach if symbol == cue else max(0, state - 1), factor if state and symbol in on else 1.0)
        for state in range(reach + 1) for symbol in range(OTHER + 1)})


def after(cue: int, factor: float) -> Transducer:
    """Multiplies weights in the rest of the clause after ``cue``."""
    return Transducer(2, {(state, symbol): (1 if state or symbol == cue else 0, factor if state else 1.0)
                          for state in (0, 1) for symbol in range(OTHER + 1)})


GRAMMAR = near(TARGET, 3, 1.5).compose(near(NEGATION, 2, 0.4)).compose(after(REPORT, 0.6))
THREAT_WEIGHT = 0.3


class Lexicon(dict):
    """Maps a word to its symbol and weight; ``stems`` are insulting word beginnings with weights."""

    def __init__(self, stems: dict[str, float]):
        self.stems = stems

    def __missing__(self, word: str) -> tuple[int, float]:
        weight = max((self.stems.get(word[:n], 0.0) for n in STEM_LENGTHS if n <= len(word)), default=0.0)
        found = (INSULT, weight) if weight else (CUE_OF.get(word, OTHER), 0.0)
        if found[0] == THREAT:
            found = (THREAT, THREAT_WEIGHT)
        if len(self) > 200_000:
            self.clear()
        self[word] = found
        return found


def clause_scores(text: str | None, lexicon: Lexicon) -> tuple[float, float]:
    """The sum and the largest of a text's clause scores."""
    total = most = 0.0
    read = [lexicon[token] for token in TOKEN.findall(text.lower())] if text else []
    if not any(weight for _, weight in read):
        return total, most
    state, clause = 0, 0.0
    for token, (symbol, weight) in zip(TOKEN.findall(text.lower()), read):
        if len(token) == 1 and not token.isalpha():
            total, most, state, clause = total + clause, max(most, clause), 0, 0.0
            continue
        state, factor = GRAMMAR.step[state, symbol]
        clause += weight * factor
    return total + clause, max(most, clause)


@dataclass(frozen=True)
class ToxicityModel:
    """Insulting stems with weights, and the logistic weights of the clause scores."""

    stems: dict[str, float]
    weights: tuple[float, float, float]

    def score(self, text: str | None, lexicon: Lexicon) -> float:
        total, most = clause_scores(text, lexicon)
        z = self.weights[0] + self.weights[1] * np.log1p(total) + self.weights[2] * most
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def _stem_counts(batches):
    """For each task, in how many toxic and other texts each word beginning occurs."""
    toxic, other = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
            found = {word[:n] for word in set(TOKEN.findall((text.as_py() or "").lower()))
                     for n in STEM_LENGTHS if n <= len(word)}
            (toxic if label else other).update(found)
    stems = list(toxic.keys() | other.keys())
    for low in range(0, max(len(stems), 1), 50_000):
        part = stems[low:low + 50_000]
        yield pa.RecordBatch.from_pydict({"stem": pa.array(part, pa.string()),
                                          "toxic": pa.array([toxic[s] for s in part], pa.int64()),
                                          "other": pa.array([other[s] for s in part], pa.int64())})


def _fit_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Newton's method with a small ridge."""
    x, w = np.column_stack([np.ones(len(x)), x]), np.zeros(x.shape[1] + 1)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w))
        w -= np.linalg.solve(hessian, x.T @ (p - y) + 0.1 * w)
    return w


def train_toxicity(documents: DataFrame, labels: DataFrame, usable: Column | None = None) -> ToxicityModel:
    """Fit on at most ``LABELLED_TEXTS`` labelled texts, picked by a hash of doc_id.

    ``labels`` has doc_id and toxic (0 or 1); ``usable`` keeps some of its rows.
    Without labels of both kinds nothing is learned and every text scores low.
    """
    rows = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).dropna()
    rows = rows.where(usable) if usable is not None else rows
    # At most LABELLED_TEXTS rows of two numbers: safe to broadcast.
    picked = rows.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id")).limit(LABELLED_TEXTS)
    texts = (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
             .join(F.broadcast(picked), "doc_id").select("text", "toxic"))
    kinds = {r["toxic"]: r["count"] for r in picked.groupBy("toxic").count().collect()}
    if len(kinds) < 2:
        return ToxicityModel({}, (-3.0, 1.0, 1.0))
    least = max(3, round(0.015 * kinds[1]))
    counted = (texts.mapInArrow(releasing(_stem_counts), "stem string, toxic long, other long").groupBy("stem")
               .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
               .where((F.col("toxic") >= least) & (F.col("toxic") >= PUREST * (F.col("toxic") + F.col("other"))))
               .orderBy(F.desc("toxic"), "stem").limit(MOST_STEMS).collect())
    stems = {r["stem"]: r["toxic"] / (r["toxic"] + r["other"] + 1) for r in counted}

    def features(batches):
        lexicon = Lexicon(stems)
        for batch in batches:
            scores = [clause_scores(text.as_py(), lexicon) for text in batch.column(0)]
            yield pa.RecordBatch.from_pydict({
                "total": pa.array([s[0] for s in scores], pa.float64()),
                "most": pa.array([s[1] for s in scores], pa.float64()), "toxic": batch.column(1)})

    seen = texts.mapInArrow(releasing(features), "total double, most double, toxic int").collect()  # at most LABELLED_TEXTS rows
    x = np.array([(np.log1p(r["total"]), r["most"]) for r in seen]).reshape(-1, 2)
    return ToxicityModel(stems, tuple(map(float, _fit_logistic(x, np.array([r["toxic"] for r in seen], float)))))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """All columns of ``documents`` and ``toxicity``, a score from 0 to 1.

    A null or empty text gets the score of a text without insults.  A column
    named ``toxicity`` is replaced.
    """
    kept = documents.drop("toxicity")
    held = kept.columns

    def score(batches):
        lexicon = Lexicon(model.stems)
        for batch in batches:
            texts = batch.column(held.index("text"))
            scores = pa.array([model.score(text.as_py(), lexicon) for text in texts], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*held, "toxicity"])

    return kept.mapInArrow(releasing(score), StructType([*kept.schema.fields]).add("toxicity", DoubleType()))
