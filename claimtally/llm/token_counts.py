"""Count tokens, caching the results so that no text is encoded twice by the same tokenizer.

The cache is a Parquet table of ``digest`` and ``n_tokens``, partitioned by tokenizer version. The only normalization
is treating null as empty text, which cannot change a count.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from importlib.metadata import version
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame

from claimtally.functions.expressions import alias_exprs
from claimtally.llm.documents import ROW_KEY, TEXT_HASH, Annotated
from claimtally.llm.text_arrays import chunk_batches, split_before_spaces, list_sums
from claimtally.llm.text_sql import TEXT_OR_EMPTY
from claimtally.operators.joins import salted_join
from claimtally.sources.files import Folder
from claimtally.sources.workspace import resolve_job_dir, materialize, scratch_space

# Limits for each task's in-memory token count cache: the number of text pieces and the characters per piece.
MAX_CACHED_PIECES = 500_000
MAX_CACHED_PIECE_CHARS = 32

_CACHE_SCHEMA = "digest binary, n_tokens long"
_ENCODE_BATCH_SIZE = 256


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a tokenizer file: ``.json`` for ``tokenizers`` or ``.model`` for ``sentencepiece``."""

    library: str
    content: bytes

    @classmethod
    def read(cls, path: str) -> "TokenizerFile":
        """Read the file once on the driver, so executors do not need access to it."""
        library_by_suffix = {".json": "tokenizers", ".model": "sentencepiece"}
        if Path(path).suffix not in library_by_suffix:
            raise ValueError(f"{path} is neither a .json nor a .model file")
        return cls(library_by_suffix[Path(path).suffix], Path(path).read_bytes())

    @property
    def digest(self) -> str:
        """A hash of the file contents and the library name and version."""
        return sha256(
            f"{self.library} {version(self.library)}\n".encode() + self.content
        ).hexdigest()

    def counter(self) -> Callable[[pa.Array], np.ndarray]:
        """Return a function that counts tokens per text, without added special tokens, truncation or padding."""
        if self.library == "sentencepiece":
            processor = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return lambda texts: np.array(
                [len(processor.encode(text)) for text in texts.to_pylist()], np.int64
            )

        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if isinstance(tokenizer.model, tokenizers.models.BPE):
            # Disable the BPE word cache: it outlives the model and would leak memory in workers reused across tasks.
            tokenizer.model._resize_cache(0)

        def encode_and_count(texts: list[str]) -> np.ndarray:
            batches = batched(texts, _ENCODE_BATCH_SIZE)
            encoded_batches = (
                tokenizer.encode_batch_fast(batch, add_special_tokens=False)
                for batch in batches
            )
            return np.array(
                [
                    len(encoding)
                    for encodings in encoded_batches
                    for encoding in encodings
                ],
                np.int64,
            )

        if _preserves_word_boundaries(json.loads(self.content)):
            return _make_cached_counter(encode_and_count)
        return lambda texts: encode_and_count(texts.to_pylist())


def count_tokens(
    docs: DataFrame, tokenizer_path: str, cache_dir: str | None = None
) -> DataFrame:
    """Return each document's ``doc_id``, UTF-8 ``n_bytes`` and ``n_tokens``. Both counts are 0 for null or empty text.

    Texts missing from the cache under ``cache_dir`` are encoded once each and their counts appended. If ``cache_dir``
    is omitted, the cache starts empty. It is safe for two runs to append an entry for the same text.
    """
    spark = docs.sparkSession
    tokenizer = TokenizerFile.read(tokenizer_path)
    cache_root = resolve_job_dir(spark, cache_dir, "token_counts")
    partition_dir = f"tokenizer={tokenizer.digest}"
    cache_path = f"{cache_root}/{partition_dir}"
    texts = docs.selectExpr("doc_id", f"{TEXT_OR_EMPTY} as text")

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        count_fn = tokenizer.counter()
        for chunk in chunk_batches(batches):
            yield pa.record_batch(
                {"digest": chunk["digest"], "n_tokens": count_fn(chunk["text"])}
            )

    with scratch_space(spark) as save:
        keys = alias_exprs(
            text_hash=TEXT_HASH,
            n_bytes="bigint(octet_length(text))",
            digest="unhex(sha2(text, 256))",
        )
        digests = save(texts.select("doc_id", *keys))
        # Deduplicate by digest, choosing one representative document to fetch each text from.
        cache_misses = (
            digests.groupBy("digest", "text_hash", "doc_id")
            .agg(*alias_exprs(copies="count(*)"))
            .groupBy("digest", "text_hash")
            .agg(*alias_exprs(first="min(struct(copies, doc_id))"))
            .select("digest", "text_hash", "first.*")
        )
        if Folder(spark, cache_root).names(partition_dir):
            cache_misses = cache_misses.join(
                spark.read.schema(_CACHE_SCHEMA).parquet(cache_path),
                "digest",
                "left_anti",
            )
        uncached = Annotated.join(
            texts, save(cache_misses), ROW_KEY, "inner"
        ).without_repeats()
        new_counts = uncached.rows.selectExpr(
            uncached.field("digest"), "text"
        ).mapInArrow(count_partition_tokens, _CACHE_SCHEMA)
        new_counts.write.mode("append").parquet(cache_path)

        cached_counts = (
            spark.read.schema(_CACHE_SCHEMA)
            .parquet(cache_path)
            .dropDuplicates(["digest"])
        )
        doc_counts = salted_join(digests, cached_counts, ["digest"])
        return materialize(doc_counts.select("doc_id", "n_bytes", "n_tokens"))


def _preserves_word_boundaries(config: dict) -> bool:
    """Return whether the tokenizer splits raw text with the byte-level regex and no added token involves a space."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in config["added_tokens"]
        )
    )


def _make_cached_counter(
    count_fn: Callable[[list[str]], np.ndarray],
) -> Callable[[pa.Array], np.ndarray]:
    """Return a counter that sums per-word token counts, tokenizing only words missing from the task's cache."""
    cache: dict[str, int] = {}

    def count_with_cache(texts: pa.Array) -> np.ndarray:
        pieces, offsets = split_before_spaces(texts)
        distinct_pieces = pieces.dictionary.to_numpy(False)
        counts = np.array([cache.get(piece, -1) for piece in distinct_pieces], np.int64)
        is_miss = counts < 0
        counts[is_miss] = count_fn(distinct_pieces[is_miss].tolist())
        if len(cache) < MAX_CACHED_PIECES:
            new_entries = zip(
                distinct_pieces[is_miss], counts[is_miss].tolist(), strict=True
            )
            cache.update(
                entry
                for entry in new_entries
                if len(entry[0]) <= MAX_CACHED_PIECE_CHARS
            )
        return list_sums(counts[pieces.indices.to_numpy()], offsets)

    return count_with_cache
