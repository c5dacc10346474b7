"""Near-duplicate detection with SimHash (Charikar, 2002).

Texts are scanned once to compute their fingerprints. Later stages use only a few numbers per document, and the
similarity search runs on distinct fingerprints, so a million copies of a text cost no more to search than one.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from offblock.functions.names import unique_column_name
from offblock.llm.batches import make_sliced_udf, sanitize_text
from offblock.llm.components import find_connected_components
from offblock.llm.vantage import SHARD_ROWS, find_similarity_edges
from offblock.operators.keyed import join_lookup
from offblock.operators.sizes import broadcast_if_small
from offblock.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = (1 << 16) - 1


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the text's 64-bit SimHash as a long. A bit is 1 if set in over half of its word shingles' XXH64 hashes.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text shorter than ``shingle_words`` forms
    a single shingle. A null text, or one with no words, has fingerprint 0.
    """

    def compute_simhashes(texts: pa.Array) -> pa.Array:
        tokenized = (
            encoded.lower().split()
            for encoded in texts.cast(pa.large_binary()).to_pylist()
        )
        bits = [_majority_bits(words, shingle_words) for words in tokenized]
        return pa.array(np.packbits(bits, axis=1).view("<i8").ravel())

    return make_sliced_udf(compute_simhashes, "long")(sanitize_text(text))


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``. Texts with no words are
    treated like any others. Duplicate rows are all returned. A row with a null id can connect other rows but never
    supplies the component id.
    """
    hashed = documents.select(
        F.col("doc_id").alias("member"),
        simhash("text", shingle_words).alias("fingerprint"),
    )
    return _with_first_member(hashed, max_distance, shard_rows).toDF(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id in each :func:`find_near_duplicate_groups` group, preserving the schema.

    Null ids sort last. Ties on id are broken by a hash of the text, and exact duplicates are reduced to one row.
    """
    join_key = unique_column_name("member", documents)
    member = F.struct(
        F.isnull("doc_id").alias("no_id"),
        F.col("doc_id").alias("id"),
        F.xxhash64("text").alias("hash"),
    )
    hashed = documents.select(
        member.alias("member"), simhash("text", shingle_words).alias("fingerprint")
    )
    representatives = _with_first_member(hashed, max_distance, SHARD_ROWS).filter(
        "member = first_member"
    )
    retained_keys = broadcast_if_small(
        materialize(
            representatives.select(F.col("member").alias(join_key)), "kept-documents"
        )
    )
    return (
        documents.withColumn(join_key, member)
        .dropDuplicates([join_key])
        .join(retained_keys, join_key, "left_semi")
        .drop(join_key)
    )


def _with_first_member(
    hashed: DataFrame, max_distance: int, shard_rows: int
) -> DataFrame:
    """Add ``first_member``, the smallest member of the connected component, to each (``member``, ``fingerprint``) row."""
    members = materialize(hashed, "fingerprints")
    vertices = materialize(
        members.groupBy("fingerprint").agg(F.min("member").alias("member")),
        "distinct-fingerprints",
    )
    roots = find_connected_components(
        find_similarity_edges(vertices.select("fingerprint"), max_distance, shard_rows)
    )
    joined = vertices.join(
        broadcast_if_small(roots.toDF("fingerprint", "root")), "fingerprint", "left"
    )
    components = joined.withColumn("root", F.coalesce("root", "fingerprint"))
    representatives = components.groupBy("root").agg(
        F.min("member").alias("first_member")
    )
    component_lookup = join_lookup(components, representatives, ["root"]).select(
        "fingerprint", "first_member"
    )
    return join_lookup(
        members, materialize(component_lookup, "components"), ["fingerprint"]
    )


def _majority_bits(words: list[bytes], shingle_words: int) -> np.ndarray:
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, itertools.repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return 2 * bit_counts > len(hashes)
