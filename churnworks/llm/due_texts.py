"""Select one text per digest missing from a cache or ledger, with minimal shuffling.

Most texts are unique and can be processed in their input partition. Two size-bounded Bloom filters
identify them: the first selects pending texts, and the second flags the duplicates and false
positives among those. Only the flagged texts are shuffled for an exact join. Saturated filters
cause more texts to be shuffled but do not change the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnworks.operators.joins import bloom_semi_join, bloom_anti_join
from churnworks.sources.scratch import materialize

_FINGERPRINT = ["fingerprint"]


def compute_fingerprint(text: Column | str) -> Column:
    """Return a 64-bit hash of the text. It is much cheaper than a digest, but may collide."""
    return F.xxhash64(text).alias("fingerprint")


def select_representatives(keys: DataFrame, digest_col: str) -> DataFrame:
    """Deduplicate `keys` by digest, keeping the smallest `fingerprint` as its representative."""
    return keys.groupBy(digest_col).agg(F.min("fingerprint").alias("fingerprint"))


def select_pending_texts(
    texts: DataFrame,
    keys: DataFrame,
    pending_keys: DataFrame,
    digest_col: str,
    may_stay: Column | str = "true",
) -> DataFrame:
    """Return exactly one row of `texts` for each row of `pending_keys`.

    `keys` holds the digest and `fingerprint` of every row of `texts`, and `pending_keys` is a subset
    of the `select_representatives` output. Extra columns of `pending_keys` are included, but are
    null for texts that skip the shuffle; only rows that satisfy `may_stay` can skip it.
    """
    # One filter word per row to exclude is ample, and an empty cache has few such rows.
    filter_words = 1 + keys.count() - pending_keys.count()
    candidate_keys, candidate_texts = (
        bloom_semi_join(df, pending_keys, _FINGERPRINT, filter_words)
        for df in (keys, texts)
    )
    candidate_counts = candidate_keys.groupBy(_FINGERPRINT).count()
    expected_counts = pending_keys.filter(may_stay).select(
        *_FINGERPRINT, F.lit(1).cast("long").alias("count")
    )
    ambiguous_keys = materialize(
        candidate_counts.join(expected_counts, expected_counts.columns, "anti")
    )

    join_keys = [digest_col, *_FINGERPRINT]
    shuffled_df = bloom_semi_join(
        candidate_texts, ambiguous_keys, _FINGERPRINT
    ).dropDuplicates(join_keys)
    unshuffled_df = bloom_anti_join(candidate_texts, ambiguous_keys, _FINGERPRINT)
    return unshuffled_df.unionByName(
        shuffled_df.join(pending_keys, join_keys), allowMissingColumns=True
    )
