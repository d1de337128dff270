"""Near-duplicate document detection with SimHash fingerprints (Charikar, 2002).

Exact duplicates share a fingerprint that is searched once, so they generate no candidate pairs.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from quayside.llm.arrays import split_words
from quayside.llm.corpus import document_id, select_documents_by_id, text_or_empty
from quayside.llm.hamming_join import find_close_pairs
from quayside.llm.tasks import map_texts
from quayside.operators.components import connected_components
from quayside.operators.joins import join_aggregate
from quayside.storage.scratch import materialize

HASH_SEED = 42


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    majority_bits = []
    for words in split_words(texts):
        width = min(shingle_words, len(words))
        shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
        hashes = np.frombuffer(
            b"".join(map(xxh64_digest, shingles, repeat(HASH_SEED))), np.uint8
        )
        bits = np.unpackbits(hashes).reshape(-1, 64)
        majority_bits.append(
            bits.sum(axis=0, dtype=np.min_scalar_type(len(bits))) > len(bits) // 2
        )
    return pa.array(np.packbits(majority_bits).view(">i8").astype(np.int64))


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Fingerprint a non-null text as the bits set in over half of its shingles' XXH64 hashes.

    Shingles are word n-grams, split on ASCII whitespace with A-Z lowercased and duplicates kept.
    A text shorter than ``shingle_words`` is one shingle, and one with no words has fingerprint 0.
    """
    return map_texts(text, partial(_compute_fingerprints, shingle_words), "long")


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group documents into connected components of fingerprints within ``max_distance`` bits.

    Returns ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the group. Null and
    empty texts have fingerprint 0 and are linked as usual. Each input row produces one output row,
    including duplicates. Rows with a null id are linked but never supply the ``component_id``.
    """
    if shingle_words < 1 or max_distance < 0:
        raise ValueError(
            "A shingle has at least one word, and a distance is not negative."
        )
    fingerprint = simhash(text_or_empty(), shingle_words).alias("fingerprint")
    hashed = materialize(documents.select(document_id(), fingerprint), "simhashes")
    components = connected_components(find_close_pairs(hashed, max_distance))
    members = join_aggregate(
        hashed, components.toDF("fingerprint", "group"), "fingerprint", "left"
    )
    members = materialize(
        members.withColumn("group", F.coalesce("group", "fingerprint")), "groups"
    )
    component_ids = members.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return join_aggregate(members, component_ids, "group").select(
        "doc_id", "fingerprint", "component_id"
    )


def remove_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate documents, keeping one full row for the smallest non-null id in each group."""
    groups = find_near_duplicates(documents, shingle_words, max_distance)
    return select_documents_by_id(
        documents, groups.filter(F.col("doc_id") == F.col("component_id"))
    )
