"""Identify a text's language by finding the language dictionary that compresses it best.

Each dictionary holds a language's most frequent words and is passed to zstandard as raw content.
Text is compressed in short blocks, because a long block would mostly back-reference its own
content instead of the dictionary.
"""

import logging
import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloom.llm.corpus import OVERSAMPLING_FACTOR, uniform_hash
from stockloom.llm.tasks import Columns, as_bytes, as_text, apply_struct_udf
from stockloom.operators.relational import (
    aggregate,
    project,
    repartition_for_fanout,
    top_per_key,
)

_log = logging.getLogger(__name__)

UNDETERMINED = "und"

# With the default dictionary size, this bounds the model at 64 MB.
MAX_LANGUAGES = 512

_BLOCK_BYTES = 2048
_COMPRESSION_LEVEL = 6
# Softmax temperature: this many extra compressed bytes make a language e times less likely.
_BYTES_PER_NAT = 4

_ASCII_NON_LETTERS = re.sub(rb"[A-Za-z]", b"", bytes(range(128)))
_NON_LETTERS_TO_SPACES = bytes.maketrans(
    _ASCII_NON_LETTERS, b" " * len(_ASCII_NON_LETTERS)
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier with one compression dictionary per language."""

    dictionaries: Mapping[str, bytes]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        documents_per_language: int = 1000,
        dictionary_bytes: int = 2**17,
    ) -> "LanguageIdentifier":
        """Fit on the `text` of at most `documents_per_language` rows per `lang`.

        Rows are sampled by a hash of `doc_id`. Rows with a null language or text are ignored, and
        texts are deduplicated. Raises `ValueError` for more than `MAX_LANGUAGES` languages. Each
        dictionary holds the most frequent words that fit in `dictionary_bytes`, and truncation
        is logged.
        """
        labelled = project(
            docs.filter("lang IS NOT NULL"), "doc_id", "text", lang="string(lang)"
        )
        lang_counts = labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1)
        if len(lang_counts) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        if not lang_counts:
            return cls({})
        doc_count = F.create_map(
            *(F.lit(value) for row in lang_counts for value in row)
        )[F.col("lang")]
        oversampled = labelled.filter(
            uniform_hash("doc_id") * doc_count
            < OVERSAMPLING_FACTOR * documents_per_language
        )
        texts = oversampled.select("lang", "text").dropna().distinct()
        sample = top_per_key(
            texts, ["lang"], ["xxhash64(text)"], documents_per_language, "draw"
        )

        words_expr = r"regexp_extract_all(lower(text), r'[\p{L}\p{M}]+', 0)"
        words = project(
            repartition_for_fanout(sample, ["lang", "draw"]),
            "lang",
            word=f"explode(array_distinct({words_expr}))",
        )
        doc_frequencies = aggregate(words, ["lang", "word"], documents="count(*)")
        order_by = ["documents DESC", "word"]
        # Each word needs at least two bytes: a letter and a space.
        top_words = top_per_key(
            doc_frequencies, ["lang"], order_by, dictionary_bytes // 2, "rank"
        )
        # Put the most frequent words last, where back-references cost the fewest bits.
        word_list_expr = (
            "array_join(sort_array(collect_list(struct(rank, word)), false).word, ' ')"
        )
        content_expr = f"substring(binary(concat(' ', {word_list_expr}, ' ')), -{dictionary_bytes})"
        rows = aggregate(top_words, ["lang"], content=content_expr).collect()
        if truncated_langs := sorted(
            lang for lang, content in rows if len(content) == dictionary_bytes
        ):
            _log.info(
                "%d bytes leave out the rarest words of %s",
                dictionary_bytes,
                truncated_langs,
            )
        return cls({lang: bytes(content) for lang, content in sorted(rows)})

    def predict(self, text: Column | str, min_margin: float = 0.01) -> Column:
        """Return a struct of `lang`, `score`, `margin` and `accepted` for each full text.

        `lang` is the language that compresses the text best, with ties broken alphabetically, and
        `score` is its probability among all languages. `margin` is the fraction of bytes saved
        over the second-best language, or 1 if there is only one. Predictions with a margin below
        `min_margin` are not accepted. If the text is null or has no letters, or the model has no
        languages, the result is `und` with score and margin 0 and is not accepted.
        """
        return apply_struct_udf(
            lambda texts: self._predict(texts, min_margin),
            "lang string, score double, margin double, accepted boolean",
            text,
        )

    def _predict(self, texts: pa.Array, min_margin: float) -> Columns:
        languages = list(self.dictionaries)
        compressors = _build_compressors(tuple(self.dictionaries.values()))
        lang = [UNDETERMINED] * len(texts)
        score, margin = np.zeros((2, len(texts)))
        for row, text in enumerate(map(as_text, as_bytes(texts))):
            if languages and any(map(str.isalpha, text)):
                sizes = _compressed_sizes(text, compressors)
                best_size, second_best_size, *_ = sorted([*sizes, np.inf])
                lang[row] = languages[sizes.index(best_size)]
                score[row] = (
                    1 / np.exp((best_size - np.array(sizes)) / _BYTES_PER_NAT).sum()
                )
                margin[row] = 1 - best_size / second_best_size
        accepted = (score > 0) & (margin >= min_margin)
        return {"lang": lang, "score": score, "margin": margin, "accepted": accepted}


def _compressed_sizes(
    text: str, compressors: list[zstandard.ZstdCompressor]
) -> list[int]:
    normalized = b" ".join(
        [b"", *text.lower().encode().translate(_NON_LETTERS_TO_SPACES).split(), b""]
    )
    blocks = [
        normalized[start : start + _BLOCK_BYTES]
        for start in range(0, len(normalized), _BLOCK_BYTES)
    ]
    return [
        sum(map(len, map(compressor.compress, blocks))) for compressor in compressors
    ]


@lru_cache(maxsize=1)
def _build_compressors(
    dictionaries: tuple[bytes, ...],
) -> list[zstandard.ZstdCompressor]:
    params = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_BLOCK_BYTES,
        dict_size=max(map(len, dictionaries), default=0),
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    compressors = []
    for content in dictionaries:
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        compressors.append(
            zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
        )
    return compressors
