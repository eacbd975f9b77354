"""Detect license declarations by looking up each template's rarest words in a positional index."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from orderloom.llm import arrays
from orderloom.llm.frames import ensure_parallelism, text_or_empty
from orderloom.llm.license_templates import FAMILY_NAMES, NOTICES, Template

# Words are runs of ASCII letters, digits and non-ASCII characters.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_CHUNK_BYTES = 2**20
_CANDIDATE_BATCH_SIZE = 4096
_MATCH_TYPE = pa.struct(
    {
        "label": pa.string(),
        "wording": pa.string(),
        "start": pa.int64(),
        "coverage": pa.float64(),
    }
)
_SCAN_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "n_words": pa.int64(), "matches": pa.list_(_MATCH_TYPE)}
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = FAMILY_NAMES + NOTICES,
    min_coverage: float = 0.75,
    drift: int = 6,
) -> DataFrame:
    """Return `doc_id`, `n_words` and all license `matches` for each row of `documents`.

    A first pass computes the document frequency of each template word. The rarest word of each key
    phrase is then looked up in every text, and each hit anchors an alignment of the template. Other
    template words match if they occur within `drift` words of their expected position, and `coverage`
    is the IDF-weighted fraction of words matched. A match requires `min_coverage` and every key phrase.
    It includes the template's `label` and `wording`, and `start`, the word offset of the first key phrase.

    Null text has no words and no matches. Rows are processed independently, so duplicate rows and rows
    with a null id each produce an output row. Other columns are ignored.
    """
    texts = ensure_parallelism(
        documents.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    )
    vocabulary = pc.unique(_tokenize([template.wording for template in templates]))
    partial_counts = texts.mapInArrow(
        partial(_count_document_frequencies, vocabulary),
        "word bigint, documents bigint",
    )
    doc_frequencies = np.zeros(len(vocabulary))
    for word_id, count in partial_counts.groupBy("word").sum("documents").collect():
        doc_frequencies[word_id] = count
    idf = 1 + np.log((1 + documents.count()) / (1 + doc_frequencies))
    index = [
        _IndexedTemplate.of(template, vocabulary, idf, drift) for template in templates
    ]
    return texts.mapInArrow(
        partial(_scan_batches, vocabulary, index, min_coverage),
        from_arrow_schema(_SCAN_SCHEMA),
    )


def _tokenize(texts: list[str]) -> pa.Array:
    return arrays.lowercase_words(pa.array(texts, pa.string()), _SEPARATORS)[0]


def _encode_words(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    return pc.index_in(words, vocabulary).fill_null(-1).to_numpy().astype(np.int64)


class _Postings:
    """Positional inverted index of vocabulary words. Positions are numbered consecutively across all texts."""

    def __init__(self, texts: pa.Array, vocabulary: pa.Array):
        words, self.offsets = arrays.lowercase_words(texts, _SEPARATORS)
        self.words = _encode_words(words, vocabulary)
        positions = np.flatnonzero(self.words >= 0)
        self._entries = np.sort(self.words[positions] << 32 | positions)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def words_once_per_text(self) -> np.ndarray:
        word_ids, positions = np.divmod(self._entries, 2**32)
        return word_ids[
            arrays.changes(word_ids) | arrays.changes(self.text_at(positions))
        ]

    def places_of(self, word_id: int) -> np.ndarray:
        start, end = np.searchsorted(
            self._entries, [word_id << 32, (word_id + 1) << 32]
        )
        return self._entries[start:end] % 2**32

    def has(
        self, word_ids: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        return self._entries.searchsorted(
            (word_ids << 32) + end
        ) > self._entries.searchsorted((word_ids << 32) + start)


@dataclass(frozen=True)
class _IndexedTemplate:
    template: Template
    words: np.ndarray
    weights: np.ndarray
    phrases: list[np.ndarray]
    drift: int

    @classmethod
    def of(
        cls, template: Template, vocabulary: pa.Array, idf: np.ndarray, drift: int
    ) -> "_IndexedTemplate":
        words = _encode_words(_tokenize([template.wording]), vocabulary)
        phrases = []
        for phrase in template.key_phrases or [template.wording]:
            pattern = _encode_words(_tokenize([phrase]), vocabulary)
            starts = [
                start
                for start in range(len(words))
                if np.array_equal(words[start:][: len(pattern)], pattern)
            ]
            if not starts or not len(pattern):
                raise ValueError(
                    f"the wording of {template.label!r} lacks its key phrase {phrase!r}"
                )
            phrases.append(starts[0] + np.arange(len(pattern)))
        return cls(
            template,
            words,
            idf[words] / idf[words].sum(),
            phrases,
            drift if template.key_phrases else 0,
        )

    def matches(self, postings: _Postings, min_coverage: float) -> dict[int, float]:
        """Return the best coverage for each start position of the first key phrase."""
        best_coverage: dict[int, float] = {}
        for phrase in self.phrases:
            anchor = phrase[np.argmax(self.weights[phrase])]
            hits = postings.places_of(self.words[anchor])
            for offset in range(0, len(hits), _CANDIDATE_BATCH_SIZE):
                for start, coverage in self._verified(
                    postings, hits[offset : offset + _CANDIDATE_BATCH_SIZE], anchor
                ):
                    if coverage >= best_coverage.get(start, min_coverage):
                        best_coverage[start] = coverage
        return best_coverage

    def _verified(
        self, postings: _Postings, hits: np.ndarray, anchor: int
    ) -> Iterable[tuple[int, float]]:
        """Align template word `anchor` with each hit and return `(start, coverage)` where all key phrases match."""
        text_indices = postings.text_at(hits)
        low = postings.offsets[text_indices, None]
        high = postings.offsets[text_indices + 1, None]
        expected = hits[:, None] - anchor + np.arange(len(self.words))
        start = np.clip(expected - self.drift, low, high)
        end = np.clip(expected + self.drift + 1, low, high)
        coverage = np.round(postings.has(self.words, start, end) @ self.weights, 9)
        phrase_starts = []
        for phrase in self.phrases:
            starts = expected[:, phrase[:1]] + np.arange(-self.drift, self.drift + 1)
            ngrams = postings.words.take(
                starts[:, :, None] + np.arange(len(phrase)), mode="clip"
            )
            is_match = (
                (ngrams == self.words[phrase]).all(axis=2)
                & (starts >= low)
                & (starts + len(phrase) <= high)
            )
            phrase_starts.append(np.where(is_match, starts, -1).max(axis=1))
        has_all_phrases = np.min(phrase_starts, axis=0) >= 0
        return zip(
            phrase_starts[0][has_all_phrases].tolist(),
            coverage[has_all_phrases].tolist(),
        )


def _count_document_frequencies(
    vocabulary: pa.Array, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(vocabulary), np.int64)
    for chunk in arrays.iter_chunks(batches, "text", _CHUNK_BYTES):
        counts += np.bincount(
            _Postings(chunk["text"], vocabulary).words_once_per_text(),
            minlength=len(counts),
        )
    yield pa.record_batch({"word": np.arange(len(counts)), "documents": counts})


def _scan_batches(
    vocabulary: pa.Array,
    index: list[_IndexedTemplate],
    min_coverage: float,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.iter_chunks(batches, "text", _CHUNK_BYTES):
        postings = _Postings(chunk["text"], vocabulary)
        hits = [
            (*match, entry.template)
            for entry in index
            for match in entry.matches(postings, min_coverage).items()
        ]
        matches = [[] for _ in range(len(chunk))]
        for start, coverage, template in sorted(hits):
            text_idx = postings.text_at(start)
            matches[text_idx].append(
                (
                    template.label,
                    template.wording,
                    start - postings.offsets[text_idx],
                    coverage,
                )
            )
        yield pa.record_batch(
            [chunk["doc_id"], np.diff(postings.offsets), matches], schema=_SCAN_SCHEMA
        )
