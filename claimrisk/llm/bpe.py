"""Byte-level byte-pair encoding (BPE) and decoding of full texts, using a supplied token rank file."""

import base64
import hashlib
import re
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.functions.sql import quoted
from claimrisk.llm.frames import with_struct_fields, cast_to_string
from claimrisk.llm.transducer import Transducer, compile_merges
from claimrisk.llm.utf8 import Utf8StreamDecoder

# Pre-tokenization pattern used to train byte-level vocabularies: contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Batch size for encoding pre-tokens and decoding IDs. Texts longer than _LONG_TEXT_CHARS are also split lazily.
_CHUNK_LENGTH = 4096
_LONG_TEXT_CHARS = 2**18
_UNKNOWN_TOKEN = "\N{REPLACEMENT CHARACTER}".encode()
_NON_CHARACTER = chr(0xFFFF)


class Tokenizer:
    """BPE tokenizer that broadcasts a compiled vocabulary, whose size is independent of the corpus.

    All transformations are row-wise and need no shuffle: duplicate rows get identical results, and empty input produces
    empty output. Output columns replace existing columns of the same name.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ):
        tables = {
            "ranks": dict(ranks),
            "merges": compile_merges(ranks),
            "pattern": pattern,
            "too_new": _too_new(),
        }
        self._shared = spark.sparkContext.broadcast({"tables": tables})

    @classmethod
    def from_file(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> "Tokenizer":
        """Load a tokenizer from a local file with one base64-encoded token and its rank per line."""
        with open(path, "rb") as file:
            lines = [line.split() for line in file if line.strip()]
        return cls(
            spark,
            {base64.b64decode(token): int(rank) for token, rank in lines},
            pattern,
        )

    def encode(self, docs_df: DataFrame, text_column: str = "text") -> DataFrame:
        """Add a ``token_ids`` column. Each pattern match is encoded independently, with no special-token handling.

        Null or empty text produces no tokens. Runtime is linear in text length, even for a single very long word.
        If the highest-priority merge applies at several positions, the leftmost is merged first.
        """
        return docs_df.withColumn(
            "token_ids",
            self._column(_Codec.encode, "array<int>", cast_to_string(text_column)),
        )

    def decode(self, encoded_df: DataFrame, ids_column: str = "token_ids") -> DataFrame:
        """Add a ``decoded_text`` column. A null or empty ID list decodes to an empty string.

        Null IDs, unknown IDs and invalid UTF-8 sequences decode to U+FFFD.
        """
        return encoded_df.withColumn(
            "decoded_text", self._column(_Codec.decode, "string", quoted(ids_column))
        )

    def fingerprint(
        self, encoded_df: DataFrame, ids_column: str = "token_ids"
    ) -> DataFrame:
        """Add fingerprints for comparing two encodings, or an encoding with its source text, without storing either.

        The columns are ``n_tokens``, ``ids_sha256`` (hash of the IDs as little-endian unsigned 32-bit integers) and
        ``decoded_sha256`` (hash of the ``decode`` output as UTF-8).
        """
        schema = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
        return with_struct_fields(
            encoded_df, self._column(_Codec.fingerprint, schema, quoted(ids_column))
        )

    def _column(
        self,
        method: Callable[["_Codec", pa.Array], pa.Array],
        return_type: str,
        input_expr: str,
    ) -> Column:
        broadcast = self._shared

        def process_batch(values: pa.Array) -> pa.Array:
            return method(_get_codec(broadcast), values)

        return F.arrow_udf(process_batch, return_type)(F.expr(input_expr))


def _too_new() -> str:
    """Build a regex matching letters and digits that exist only in the latest Unicode versions.

    The ``regex`` module has newer Unicode data than Arrow and common tokenizer libraries, which treat them as unassigned.
    """
    all_characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    alnum = pa.array(regex.findall(r"[\p{L}\p{N}]", all_characters))
    code_points = sorted(
        map(
            ord,
            [
                _NON_CHARACTER,
                *alnum.filter(pc.invert(pc.utf8_is_alnum(alnum))).to_pylist(),
            ],
        )
    )
    runs = [
        [code for _, code in run]
        for _, run in groupby(enumerate(code_points), lambda pair: pair[1] - pair[0])
    ]
    # The broad character class is a fast prefilter; the exact lookbehind runs only where it matches.
    return f"[{chr(code_points[0])}-{chr(code_points[-1])}](?<=[{''.join(f'{chr(run[0])}-{chr(run[-1])}' for run in runs)}])"


def _get_codec(broadcast: Broadcast) -> "_Codec":
    """Return the worker's codec, cached in the broadcast value so that transducer states are reused across tasks."""
    cache = broadcast.value
    if "codec" not in cache:
        cache["codec"] = _Codec(**cache["tables"])
    return cache["codec"]


class _Codec:
    def __init__(
        self,
        ranks: dict[bytes, int],
        merges: dict[int, tuple[int, int]],
        pattern: str,
        too_new: str,
    ):
        self._transducer = Transducer(ranks, merges)
        self._pattern = regex.compile(pattern)
        self._too_new = re.compile(too_new)
        self._tokens = np.full(max(ranks.values()) + 2, _UNKNOWN_TOKEN, object)
        for token, rank in ranks.items():
            self._tokens[rank] = token

    def encode(self, texts: pa.Array) -> pa.Array:
        packed_ids, offsets = bytearray(), [0]
        for text in texts:
            for pretokens in batched(self._pieces(text.as_py() or ""), _CHUNK_LENGTH):
                packed_ids += b"".join(map(self._transducer.__getitem__, pretokens))
            offsets.append(len(packed_ids) // 4)
        return pa.ListArray.from_arrays(offsets, np.frombuffer(packed_ids, "<i4"))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        return pa.array(
            ["".join(self._stream(ids)) for ids in _split_id_lists(id_lists)],
            pa.string(),
        )

    def fingerprint(self, id_lists: pa.Array) -> pa.Array:
        rows = []
        for ids in _split_id_lists(id_lists):
            decoded_hash = hashlib.sha256()
            for text in self._stream(ids):
                decoded_hash.update(text.encode())
            rows.append(
                (
                    len(ids),
                    hashlib.sha256(ids.astype("<u4")).hexdigest(),
                    decoded_hash.hexdigest(),
                )
            )
        fields = {
            "n_tokens": pa.int64(),
            "ids_sha256": pa.string(),
            "decoded_sha256": pa.string(),
        }
        return pa.array(rows, pa.struct(fields))

    def _pieces(self, text: str) -> Iterable[str]:
        masked, n_masked = self._too_new.subn(_NON_CHARACTER, text)
        if n_masked or self._pattern.groups or len(text) > _LONG_TEXT_CHARS:
            return (
                text[match.start() : match.end()]
                for match in self._pattern.finditer(masked)
            )
        return self._pattern.findall(text, concurrent=False)

    def _stream(self, ids: np.ndarray) -> Iterator[str]:
        decoder = Utf8StreamDecoder()
        for start in range(0, len(ids), _CHUNK_LENGTH):
            # Both clip bounds index the last entry, so out-of-range IDs map to the unknown token.
            chunk = np.clip(
                ids[start : start + _CHUNK_LENGTH], -1, len(self._tokens) - 1
            )
            yield decoder.feed(b"".join(self._tokens[chunk].tolist()))
        yield decoder.finish()


def _split_id_lists(id_lists: pa.Array) -> list[np.ndarray]:
    end_offsets = np.cumsum(pc.list_value_length(id_lists).fill_null(0).to_numpy())
    return np.split(id_lists.flatten().fill_null(-1).to_numpy(), end_offsets)[:-1]
