"""Language of texts, also of texts that mix languages.

Each word gets a log-likelihood for every learned language from its byte
trigrams.  The scripts a word is written in narrow the languages that come into
question.  A Viterbi pass over the words, with a penalty for switching, then
labels whole spans instead of single words; the language with most letters is
the text's own.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.llm import text_arrays as ta
from transitlens.llm.rows import HELD_OUT, fold, found, free_name, map_texts

UNKNOWN = "und"
#: Rows of labelled text that training reads at most, chosen by a hash.
TRAINING_ROWS = 40_000
#: What a change of language costs, in nats.
SWITCH_PENALTY = 12.0
TRIGRAM_BITS = 16
#: Words whose paths are searched together.
PATH_WORDS = 4_000_000
#: Share of a language's letters that a script needs to count as one of its own.
SCRIPT_SHARE = 0.01

#: First UTF-8 byte of the letters of a script; Han, kana and hangul count as one.
SCRIPTS = {"latin": [(0x41, 0x5A), (0x61, 0x7A), (0xC3, 0xCA)], "greek": [(0xCD, 0xCF)], "cyrillic": [(0xD0, 0xD4)],
           "hebrew": [(0xD6, 0xD7)], "arabic": [(0xD8, 0xDB)], "indic": [(0xE0, 0xE0)], "east asian": [(0xE3, 0xED)]}
_script = np.zeros(256, np.uint8)
for _i, _ranges in enumerate(SCRIPTS.values(), start=1):
    for _low, _high in _ranges:
        _script[_low:_high + 1] = _i

LETTERS = ((ta._bytes >= 65) & (ta._bytes <= 90)) | ((ta._bytes >= 97) & (ta._bytes <= 122)) | (ta._bytes >= 128)


class Model(NamedTuple):
    languages: list[str]
    #: By language and trigram, log-probabilities.
    trigrams: np.ndarray
    #: By language and script, whether the language is written in it.
    scripts: np.ndarray


def _trigrams(block: ta.Block) -> np.ndarray:
    """At each byte, the hashed trigram that ends there; other bytes than
    letters, and the row's edges, count as a space."""
    low = np.where(LETTERS[block.data], ta.LOWER[block.data], 32).astype(np.uint32)
    before = np.full(len(low) + 2, 32, np.uint32)
    before[2:] = low
    edges = block.offsets[:-1][np.diff(block.offsets) > 0]
    one, two = before[1:-1].copy(), before[:-2].copy()
    one[edges] = two[edges] = 32
    two[edges[edges + 1 < len(low)] + 1] = 32
    packed = (two << np.uint32(16)) | (one << np.uint32(8)) | low
    return (packed * np.uint32(0x9E3779B1)) >> np.uint32(32 - TRIGRAM_BITS)


def _letters(block: ta.Block) -> np.ndarray:
    return np.flatnonzero(LETTERS[block.data])


def _count(batches, languages: list[str]):
    """Counts of trigrams and scripts of a partition's texts, by language."""
    n = 1 << TRIGRAM_BITS
    counts = np.zeros((len(languages), n + len(SCRIPTS) + 1), np.int64)
    for batch in batches:
        lang = np.array([languages.index(x) for x in batch.column(1).to_pylist()], np.int64)
        for block in ta.blocks(batch.column(0)):
            at = _letters(block)
            row = np.searchsorted(block.offsets, at, "right") - 1
            own = lang[block.first + row]
            for place in (_trigrams(block)[at].astype(np.int64), n + _script[block.data[at]].astype(np.int64)):
                counts += np.bincount(own * counts.shape[1] + place, minlength=counts.size).reshape(counts.shape)
    lang, place = np.nonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(lang), pa.array(place), pa.array(counts[lang, place])],
                                     names=["lang", "place", "n"])


def train(labelled: DataFrame, training_rows: int = TRAINING_ROWS) -> Model:
    """Learn from the ``text`` and non-null ``lang`` of at most about
    ``training_rows`` rows, whole texts each."""
    labelled = labelled.select("text", "lang").filter("text is not null and lang is not null")
    by_language = sorted(labelled.groupBy("lang").count().collect(), key=lambda r: r["lang"])
    languages = [r["lang"] for r in by_language]
    rows = sum(r["count"] for r in by_language)
    share = min(1.0, training_rows / max(rows, 1))
    sample = labelled if share == 1 else labelled.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20))
    counts = np.zeros((len(languages), (1 << TRIGRAM_BITS) + len(SCRIPTS) + 1))
    for lang, place, n in (sample.mapInArrow(partial(_count, languages=languages), "lang long, place long, n long")
                           .groupBy("lang", "place").agg(F.sum("n")).toLocalIterator()):
        counts[lang, place] = n
    grams, scripts = counts[:, :1 << TRIGRAM_BITS] + 0.5, counts[:, 1 << TRIGRAM_BITS:]
    own = scripts >= SCRIPT_SHARE * scripts.sum(axis=1, keepdims=True).clip(min=1)
    own[:, 0] = True
    return Model(languages, np.log(grams / grams.sum(axis=1, keepdims=True)).astype(np.float32), own)


def word_scores(block: ta.Block, words: ta.Words, model: Model) -> np.ndarray:
    """Log-likelihood of each word in each language; a language that isn't
    written in the word's script is out, unless that leaves none."""
    grams = _trigrams(block)
    scores = np.empty((len(words.starts), len(model.languages)), np.float32)
    for lang, table in enumerate(model.trigrams):
        scores[:, lang] = np.add.reduceat(table[grams] * LETTERS[block.data], words.starts) if len(scores) else 0
    script = np.maximum.reduceat(_script[block.data], words.starts) if len(scores) else np.zeros(0, int)
    allowed = model.scripts.T[script]
    allowed[~allowed.any(axis=1)] = True
    return np.where(allowed, scores, scores.min(axis=1, keepdims=True) - 50)


def best_paths(scores: np.ndarray, offsets: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The likeliest language of every word, when each change of language within
    a row costs ``penalty``.  All rows take a step at once."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    begins, active = offsets[:-1][order], np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
    came = np.zeros(scores.shape, np.uint8)
    total, own = np.zeros((len(order), scores.shape[1]), np.float32), np.arange(scores.shape[1], dtype=np.uint8)
    for t, n in enumerate(active):
        at, now = begins[:n] + t, total[:n]
        if t:
            best = now.argmax(axis=1)
            other = now[np.arange(n), best][:, None] - penalty
            came[at] = np.where(now >= other, own, best[:, None].astype(np.uint8))
            np.maximum(now, other, out=now)
        now += scores[at]
    path = np.zeros(len(scores), np.uint8)
    last = total.argmax(axis=1)
    for t in range(len(active) - 1, -1, -1):
        at = begins[:active[t]] + t
        path[at] = last[:active[t]]
        last[:active[t]] = came[at, last[:active[t]]]
    return path


SCHEMA = "lang_pred string, score double, spans array<struct<lang: string, first_word: long, n_words: long>>"


def _label(texts: pa.Array, model: Model) -> dict[str, pa.Array]:
    preds, shares, spans, waiting = [], [], [], []

    def decide() -> None:
        offsets = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(o) for _, o, _ in waiting]))])
        path = best_paths(np.concatenate([s for s, _, _ in waiting]), offsets)
        letters = np.concatenate([n for _, _, n in waiting])
        rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        by_lang = np.bincount(rows * len(model.languages) + path, letters,
                              (len(offsets) - 1) * len(model.languages)).reshape(-1, len(model.languages))
        all_letters = by_lang.sum(axis=1)
        changes = np.ones(len(path), bool)
        changes[1:] = (path[1:] != path[:-1]) | (rows[1:] != rows[:-1])
        first = np.flatnonzero(changes)
        each = np.diff(np.append(first, len(path)))
        cuts = np.searchsorted(rows[first], np.arange(len(offsets)))
        for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
            known = all_letters[i] > 0
            preds.append(model.languages[by_lang[i].argmax()] if known else UNKNOWN)
            shares.append(float(by_lang[i].max() / all_letters[i]) if known else 0.0)
            spans.append([{"lang": model.languages[path[f]], "first_word": int(f - offsets[i]), "n_words": int(n)}
                          for f, n in zip(first[a:b], each[a:b])])
        waiting.clear()

    for block in ta.blocks(texts):
        words = ta.words(block, LETTERS)
        waiting.append((word_scores(block, words, model), words.offsets, words.ends - words.starts))
        if sum(len(s) for s, _, _ in waiting) > PATH_WORDS:
            decide()
    if waiting:
        decide()
    return {"lang_pred": pa.array(preds, pa.string()), "score": pa.array(shares, pa.float64()),
            "spans": pa.array(spans, pa.list_(pa.struct([("lang", pa.string()), ("first_word", pa.int64()),
                                                         ("n_words", pa.int64())])))}


def label_languages(docs: DataFrame, model: Model, keep=("doc_id",)) -> DataFrame:
    """The ``keep`` columns and a last one, a struct of the text's main language,
    the share of its letters that are in it, and the ``spans`` of words by
    language.  Texts that are null or have no letters, and all texts if the model
    knows no language, are ``und`` with score 0."""
    if not model.languages:
        model = Model([UNKNOWN], np.zeros((1, 1 << TRIGRAM_BITS), np.float32), np.ones((1, len(SCRIPTS) + 1), bool))
    read = free_name(docs.columns, "read")
    given = docs.withColumn(read, F.when(F.col("text").rlike(r"\p{L}"), F.col("text")))
    return map_texts(given, SCHEMA, partial(_label, model=model), keep=keep, column=read)


def language_report(docs: DataFrame) -> DataFrame:
    """Learn from three quarters of the documents, those that aren't held out,
    and predict the language of all."""
    model = train(docs.filter(fold(F.col("doc_id")) != HELD_OUT))
    labels = label_languages(docs, model)
    return found(labels, "doc_id", (fold(F.col("doc_id")) == HELD_OUT).alias("held_out"))
