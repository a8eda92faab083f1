"""Language identification with character models.

Each language gets an interpolated Kneser-Ney model of runs of letters; all else
in a text counts as one space. The models lie side by side in sorted arrays of
hashes, so that one search finds a run's probability in every language. A text
is in the language whose model needs the fewest bits for a letter of it.

How far that result can be trusted is learned from texts that trained no model.
"""

from __future__ import annotations

import functools
import sys
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procurelens.llm.toxicity import held_out
from procurelens.llm.words import mix
from procurelens.sources.tables import Tables

ORDER = 4
# Documents per language that train its model, and that the trust in results is learned from; chosen by a hash of their ids.
TRAINING_DOCUMENTS, TRIAL_DOCUMENTS = 2_000, 500
# Share of wrong results among trusted ones in the trial documents, at most.
TRUSTED_ERRORS = 0.01
UNKNOWN = "und"
CHUNK_LETTERS = 1 << 18

_PLACE = np.random.default_rng(20250131).integers(1, 2**63, ORDER, dtype=np.uint64) | np.uint64(1)


@functools.cache
def _small_letters() -> np.ndarray:
    """For each code point its small letter, or 0 if it is no letter."""
    letters = np.zeros(sys.maxunicode + 1, dtype=np.uint32)
    for code in range(sys.maxunicode + 1):
        if (letter := chr(code)).isalpha():
            letters[code] = ord(letter.lower()[0])
    return letters


def letters_of(text: str) -> np.ndarray:
    """The small letters of a text as code points, with a 0 for each run of other characters and around the text."""
    codes = _small_letters()[np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)]
    codes = np.concatenate([codes[:0], [0], codes, [0]]).astype(np.uint32)
    return codes[np.append(True, (codes[1:] != 0) | (codes[:-1] != 0))]


def _hashes(columns: list[np.ndarray]) -> list[np.ndarray]:
    """Hashes of the runs made of the last 0, 1, 2 ... of the given columns of letters."""
    sums = [np.zeros(len(columns[0]), dtype=np.uint64)]
    for letters, place in zip(reversed(columns), _PLACE):
        sums.append(sums[-1] + (letters.astype(np.uint64) + np.uint64(1)) * place)
    return [mix(total) for total in sums]


def _runs_in(codes: np.ndarray) -> list[np.ndarray]:
    """The ORDER letters up to each position, one column for each; zeros before the text."""
    padded = np.concatenate([np.zeros(ORDER - 1, np.uint32), codes])
    return [padded[at : at + len(codes)] for at in range(ORDER)]


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.searchsorted(keys, wanted).clip(max=max(0, len(keys) - 1))
    return at, keys[at] == wanted if len(keys) else np.zeros(len(wanted), dtype=bool)


@dataclass(frozen=True)
class Models:
    """The models of all languages. Items 1 to ORDER belong to runs of so many letters, sorted by hash.

    ``chances`` are the probabilities of a run's last letter after the others,
    ``rests`` what a run leaves to letters that never followed it; both have a
    column for each language. ``slope`` turns leads into scores. Results are trusted
    from ``least_score`` on, if the text needs at most ``most_bits`` for a letter.
    """

    languages: list[str]
    runs: list[np.ndarray]
    chances: list[np.ndarray]
    contexts: list[np.ndarray]
    rests: list[np.ndarray]
    slope: float = 1.0
    least_score: float = 0.0
    most_bits: float = 0.0

    def chance(self, hashes: list[np.ndarray], before: list[np.ndarray], size: int = ORDER) -> np.ndarray:
        """Probability of each letter after up to ``size`` - 1 others, in each language.

        ``hashes`` are those of the runs that end with the letter, ``before`` with the one before it.
        """
        if not size:
            return np.full((len(hashes[0]), len(self.languages)), 1 / (sys.maxunicode + 1))
        at, found = _find(self.runs[size], hashes[size])
        result = self.chances[size][at] if len(self.runs[size]) else np.zeros((len(at), len(self.languages)))
        if not found.all():
            new = ~found
            shorter = self.chance([h[new] for h in hashes], [h[new] for h in before], size - 1)
            at, found = _find(self.contexts[size], before[size - 1][new])
            result[new] = np.where(found[:, None], self.rests[size][at], 1.0) * shorter
        return result

    def bits(self, text: str) -> tuple[np.ndarray, int]:
        """Bits that each model needs for a text, and how many letters and spaces it has. No letters need none."""
        codes = letters_of(text)
        total, count = np.zeros(len(self.languages)), len(codes) - 1
        for begin in range(0, count, CHUNK_LETTERS):
            # A piece overlaps the one before, so that no run is cut.
            start = max(0, begin - ORDER)
            hashes = _hashes(_runs_in(codes[start : begin + CHUNK_LETTERS + 1]))
            first = begin + 1 - start
            chances = self.chance([h[first:] for h in hashes], [h[first - 1 : -1] for h in hashes])
            total -= np.log2(chances).sum(axis=0)
        return total, count


def fit(counts: list[tuple[str, bytes, int]]) -> Models:
    """Models from how often each run of ORDER letters, as 32-bit code points, occurs in each language."""
    languages = sorted({language for language, _, _ in counts})
    column = np.array([languages.index(language) for language, _, _ in counts], dtype=np.int64)
    codes = np.frombuffer(b"".join(run for _, run, _ in counts), dtype="<u4").reshape(-1, ORDER)
    times = np.array([n for _, _, n in counts], dtype=float)
    empty = np.zeros(0, np.uint64), np.zeros((0, len(languages)))
    models = Models(languages, *([empty[part]] * (ORDER + 1) for part in (0, 1, 0, 1)))

    seen = []
    for size in range(ORDER, 0, -1):
        seen.append((size, codes, column, times))
        # A shorter run counts once for each letter that comes before it.
        kept, at = np.unique(np.column_stack([column, codes[:, 1:]]), axis=0, return_inverse=True)
        column, codes, times = kept[:, 0], kept[:, 1:], np.bincount(at.ravel(), minlength=len(kept)).astype(float)

    for size, codes, column, times in reversed(seen):
        once, twice = (np.bincount(column[times == n], minlength=len(languages)) for n in (1, 2))
        discount = np.clip(once / np.maximum(1, once + 2 * twice), 0.1, 0.9)
        hashes = _hashes(list(codes.T))
        before = _hashes(list(codes.T[:-1]) or [codes[:, 0]])
        contexts, context = np.unique(before[size - 1], return_inverse=True)
        runs, first, run = np.unique(hashes[size], return_index=True, return_inverse=True)
        totals, kinds = np.zeros((2, len(contexts), len(languages)))
        np.add.at(totals, (context, column), times)
        np.add.at(kinds, (context, column), 1.0)
        models.contexts[size] = contexts
        models.rests[size] = np.where(totals > 0, discount * kinds / np.maximum(1, totals), 1.0)
        own = np.zeros((len(runs), len(languages)))
        own[run, column] = (times - discount[column]) / totals[context, column]
        shorter = models.chance([h[first] for h in hashes], [h[first] for h in before], size - 1)
        models.chances[size] = own + models.rests[size][context[first]] * shorter
        models.runs[size] = runs
    return models


def _sample(documents: DataFrame) -> tuple[set[int], set[int]]:
    """Ids of the documents that train the models, and of those for the trial."""
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = documents.where("doc_id is not null and lang is not null and text is not null").select("lang", "doc_id").distinct()
    chosen = ids.withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= TRAINING_DOCUMENTS + TRIAL_DOCUMENTS)
    rows = chosen.select("doc_id", "place").collect()
    # Every fifth document is for the trial, so that languages with few documents have some of both.
    trial = {i for i, place in rows if place % 5 == 0}
    return {i for i, _ in rows} - trial, trial


def train(documents: DataFrame) -> Models:
    """Models from ``documents(doc_id, text, lang)`` whose ``lang`` is known.

    Each language is learned from up to TRAINING_DOCUMENTS whole texts. Rows
    without an id, text or language teach nothing. Without any, no language is known.
    """
    learning, trial = _sample(documents)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, runs, times = [], [], []
            for i, text, language in zip(*[batch[name].to_pylist() for name in ("doc_id", "text", "lang")]):
                if i in learning:
                    columns = [letters[1:] for letters in _runs_in(letters_of(text))]
                    _, first, n = np.unique(_hashes(columns)[ORDER], return_index=True, return_counts=True)
                    languages += [language] * len(first)
                    runs += [run.tobytes() for run in np.column_stack(columns)[first].astype("<u4")]
                    times += n.tolist()
            yield pa.RecordBatch.from_arrays(
                [pa.array(languages, pa.string()), pa.array(runs, pa.binary()), pa.array(times, pa.int64())], ["lang", "run", "n"])

    known = documents.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    counts = known.mapInArrow(count, "lang string, run binary, n long").groupBy("lang", "run").agg(F.sum("n")).collect()
    models = fit([tuple(row) for row in counts])
    if not counts:
        return models

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(language, *_lead(models, text)) for i, text, language in zip(
                *[batch[name].to_pylist() for name in ("doc_id", "text", "lang")]) if i in trial]
            columns = zip(*rows) if rows else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(columns, (pa.string(), pa.string(), pa.float64(), pa.float64()))],
                ["lang", "found", "lead", "bits"])

    rows = known.mapInArrow(measure, "lang string, found string, lead double, bits double").where("found <> 'und'").collect()
    right = np.array([row.lang == row.found for row in rows], dtype=bool)
    return calibrate(models, right, *np.array([(row.lead, row.bits) for row in rows]).reshape(-1, 2).T)


def calibrate(models: Models, right: np.ndarray, leads: np.ndarray, bits: np.ndarray) -> Models:
    """``models`` with what trial texts show: whether the result was right, its lead and the bits for a letter."""
    if not right.any():
        return models
    most_bits = float(bits[right].max())
    # One wrong result without a lead keeps the curve finite where all are right.
    right, leads = np.append(right, [True, False]), np.append(leads, [0.0, 0.0])
    slopes = np.geomspace(0.01, 100, 200)
    scores = _score(leads[None, :], slopes[:, None], len(models.languages))
    slope = slopes[np.argmax(np.log(np.where(right, scores, 1 - scores).clip(1e-12)).sum(axis=1))]
    scores = _score(leads, slope, len(models.languages))
    order = np.argsort(-scores, kind="stable")
    wrong = np.cumsum(~right[order]) / np.arange(1, len(order) + 1)
    trusted = np.flatnonzero(wrong <= TRUSTED_ERRORS)
    least = scores[order][trusted[-1]] if len(trusted) else 1.0
    return replace(models, slope=float(slope), least_score=float(least), most_bits=most_bits)


def _score(lead, slope, languages: int):
    """From the chance of a guess, without a lead, to 1."""
    return 1 / (1 + (languages - 1) * np.exp(-slope * lead))


def _lead(models: Models, text: str | None) -> tuple[str, float, float]:
    """The language of a text, its lead over the next one, which is smaller for short texts, and its bits for a letter."""
    if not models.languages:
        return UNKNOWN, 0.0, 0.0
    total, count = models.bits(text or "")
    if count < 2:
        return UNKNOWN, 0.0, 0.0
    best = int(np.argmin(total))
    others = np.delete(total, best)
    lead = (others.min() - total[best]) / np.sqrt(count) if len(others) else 0.0
    return models.languages[best], float(lead), float(total[best] / count)


def identify_languages(documents: DataFrame, models: Models) -> DataFrame:
    """``(doc_id, lang_pred, score, trusted)`` of every row of ``documents(doc_id, text)``.

    ``score`` is the estimated chance that the language is right. A result is ``trusted`` if
    at most TRUSTED_ERRORS of the trial texts with such a score were wrong, and if the text is no
    stranger to its model than those; reject the others where a wrong language does harm. Texts that are null or have no
    letter are ``und`` with score 0. Equally likely languages: the first by
    name. Repeated rows are judged alike, long texts whole.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_lead(models, text.as_py()) for text in batch["text"]]
            scores = [0.0 if language == UNKNOWN else float(_score(lead, models.slope, len(models.languages))) for language, lead, _ in found]
            trusted = [score > 0 and score >= models.least_score and bits <= models.most_bits for score, (*_, bits) in zip(scores, found)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([language for language, *_ in found], pa.string()), pa.array(scores, pa.float64()),
                 pa.array(trusted, pa.bool_())],
                ["doc_id", "lang_pred", "score", "trusted"])

    return documents.select("doc_id", "text").mapInArrow(judge, "doc_id long, lang_pred string, score double, trusted boolean")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a fifth of them, marked ``held_out``, teaches nothing."""
    documents = Tables(spark, root).documents
    apart = held_out(5, 0)
    return identify_languages(documents, train(documents.where(~apart))).select(
        "doc_id", apart.alias("held_out"), "lang_pred", "score", "trusted")
