"""Label the language of every stretch of a text, and of the text as a whole.

A model counts letter triples per language over all labelled texts. A text's
words are scored against each language; the script of a word rules out
languages that do not use it. The Viterbi algorithm then finds the best sequence
of languages, in which every change costs a penalty, so that single odd words do
not break a span but a sentence in another language does.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.words import byte_class, find_words, text_blocks

TRIPLES = 1 << 14
SWITCH_PENALTY = 12.0
UNDETERMINED = "und"
#: Share of a language's words that a script needs to count as one of its scripts.
MIN_SCRIPT_SHARE = 0.01
#: First bytes of UTF-8 characters by script: Latin, Greek, Cyrillic, Hebrew, Arabic, South Asian, East Asian, Korean, other.
SCRIPTS = [(0x41, 0x5A), (0xCE, 0xCF), (0xD0, 0xD4), (0xD6, 0xD7), (0xD8, 0xDB), (0xE0, 0xE0), (0xE3, 0xE9), (0xEA, 0xED), (0xF0, 0xF4)]
WORD_BYTES = byte_class((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
ASCII_LETTERS = byte_class((0x41, 0x5A), (0x61, 0x7A))

_script_of_byte = np.zeros(256, np.int8)
for _number, (_first, _last) in enumerate(SCRIPTS):
    _script_of_byte[_first:_last + 1] = _number


@dataclass
class LanguageModel:
    """languages, log-probability of each triple per language, and the scripts each language uses."""

    languages: list[str]
    triples: np.ndarray
    scripts: np.ndarray


def _word_triples(data: np.ndarray, words) -> tuple[np.ndarray, np.ndarray]:
    """The number of the triple ending at each byte of a block, a word's start and end padded, and each word's script."""
    lower = np.where(byte_class((0x41, 0x5A))[data], data + 32, data).astype(np.uint32)
    back = np.zeros((2, len(data)), np.uint32)
    back[0, 1:], back[1, 2:] = lower[:-1], lower[:-2]
    back[:, words.starts] = 32
    second = words.starts + 1
    back[1, second[second < words.ends]] = 32
    code = lower * np.uint32(0x9E3779B1) + back[0] * np.uint32(0x85EBCA77) + back[1] * np.uint32(0xC2B2AE3D)
    script = np.maximum.reduceat(_script_of_byte[data], words.starts) if len(words.starts) else np.zeros(0, np.int8)
    return (code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(18), script


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Triples and word scripts per language in one task: lang, feature, n."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = batch.column("lang").to_pylist()
        for first, end, data, offsets in text_blocks(batch.column("text")):
            words = find_words(data, offsets, WORD_BYTES)
            triples, scripts = _word_triples(data, words)
            inside = WORD_BYTES[data]
            for row in range(end - first):
                a, b = offsets[row], offsets[row + 1]
                total = counts.setdefault(languages[first + row], np.zeros(TRIPLES + len(SCRIPTS), np.int64))
                total[:TRIPLES] += np.bincount(triples[a:b][inside[a:b]], minlength=TRIPLES)
                total[TRIPLES:] += np.bincount(scripts[words.first_of_text[row]:words.first_of_text[row + 1]], minlength=len(SCRIPTS))
    for language, total in counts.items():
        features = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * len(features), pa.string()), pa.array(features, pa.int32()), pa.array(total[features], pa.int64())],
            names=["lang", "feature", "n"])


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Count over all rows of labelled (text, lang); rows with a null are ignored.

    The model has TRIPLES numbers per language, whatever the number of rows.
    """
    counts = (labelled.select("text", "lang").dropna().mapInArrow(_count, "lang string, feature int, n long")
              .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.zeros((len(languages), TRIPLES + len(SCRIPTS)))
    table[np.searchsorted(languages, counts["lang"]), counts["feature"].to_numpy()] = counts["n"]
    triples, scripts = table[:, :TRIPLES] + 0.5, table[:, TRIPLES:]
    return LanguageModel(languages, np.log(triples / triples.sum(1, keepdims=True)).T.astype(np.float32).copy(),
                         scripts >= MIN_SCRIPT_SHARE * np.maximum(1, scripts.sum(1, keepdims=True)))


def best_languages(scores: np.ndarray, first_of_text: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The best language of every word: scores has a row per word; all texts advance together, word by word."""
    lengths = np.diff(first_of_text)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = first_of_text[:-1][order], lengths[order]
    alive = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
    came_from = np.empty(scores.shape, np.int16)
    own = np.arange(scores.shape[1], dtype=np.int16)
    total = np.zeros((len(starts), scores.shape[1]), np.float32)
    for step, n in enumerate(alive):
        now, at = total[:n], starts[:n] + step
        best = now.argmax(1)
        switched = now[np.arange(n), best, None] - penalty * (step > 0)
        stay = now >= switched
        came_from[at] = np.where(stay, own, best[:, None])
        total[:n] = np.where(stay, now, switched) + scores[at]
    labels = np.empty(len(scores), np.int16)
    state = total.argmax(1)
    for step in range(len(alive) - 1, -1, -1):
        n = alive[step]
        at = starts[:n] + step
        labels[at] = state[:n]
        state[:n] = came_from[at, state[:n]]
    return labels


def _labels(model: LanguageModel):
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unused = ~model.scripts.any(0)
        for batch in batches:
            texts = batch.column("text")
            all_scores, sizes, begins, ends, firsts = [], [], [], [], [np.zeros(1, np.int64)]
            has_letter = np.zeros(len(texts), bool)
            for first, end, data, offsets in text_blocks(texts):
                words = find_words(data, offsets, WORD_BYTES)
                letters = np.append(0, np.cumsum(ASCII_LETTERS[data]))[offsets]
                has_letter[first:end] = np.diff(letters) > 0
                for row in np.flatnonzero(~has_letter[first:end] & (np.diff(words.first_of_text) > 0)):
                    has_letter[first + row] = any(map(str.isalpha, texts[int(first + row)].as_py()))
                if len(words.starts):
                    triples, scripts = _word_triples(data, words)
                    bounds = np.column_stack([words.starts, words.ends]).ravel()
                    per_byte = np.vstack([model.triples[triples], np.zeros((1, len(model.languages)), np.float32)])
                    scores = np.add.reduceat(per_byte, bounds, axis=0)[::2]
                    all_scores.append(scores - 1e4 * ~(model.scripts.T[scripts] | unused[scripts, None]))
                characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
                base = np.repeat(characters[offsets[:-1]], np.diff(words.first_of_text))
                begins.append(characters[words.starts] - base)
                ends.append(characters[words.ends] - base)
                firsts.append(words.first_of_text[1:] + firsts[-1][-1])
            first_of_text = np.concatenate(firsts)
            begin, end_ = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (begins, ends))
            scores = np.concatenate([np.zeros((0, len(model.languages)), np.float32), *all_scores]).astype(np.float32)
            found = best_languages(scores, first_of_text)
            predicted, certainty, spans = [], [], []
            for row in range(len(texts)):
                a, b = first_of_text[row], first_of_text[row + 1]
                if not has_letter[row]:
                    predicted.append(UNDETERMINED), certainty.append(0.0), spans.append([])
                    continue
                share = np.bincount(found[a:b], end_[a:b] - begin[a:b], len(model.languages))
                best = int(share.argmax())
                predicted.append(model.languages[best]), certainty.append(float(share[best] / share.sum()))
                turns = np.flatnonzero(np.append(True, np.diff(found[a:b]) != 0))
                lasts = np.append(turns[1:], b - a) - 1
                spans.append([{"start": int(begin[a + x]), "end": int(end_[a + y]), "lang": model.languages[found[a + x]]}
                              for x, y in zip(turns, lasts)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(predicted, pa.string()), pa.array(certainty, pa.float64()),
                                              pa.array(spans, pa.list_(span))], names=["doc_id", "lang_pred", "score", "spans"])

    return label


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every row of docs (doc_id, text): doc_id, lang_pred, score, spans.

    spans are the stretches of one language, as characters of the text. lang_pred
    has the most letters, score is its share of them. A null text, or one without
    letters, is "und" with score 0 and no spans; so is every text if the model
    has learned no language.
    """
    schema = "doc_id long, lang_pred string, score double, spans array<struct<start: int, end: int, lang: string>>"
    if not model.languages:
        spans = F.array().cast("array<struct<start: int, end: int, lang: string>>")
        return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(UNDETERMINED).alias("lang_pred"),
                           F.lit(0.0).alias("score"), spans.alias("spans"))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_labels(model), schema)
