"""Encode high-degree fans, which have too many paths to enumerate, as bitmasks on the accounts they follow.

Fans with identical follows, such as a batch of bots, are deduplicated into one group (a "giant") that takes one bit
and is weighted by its size. A mask is an array with enough words to hold one bit per group. Methods that operate on
masks take column names and return SQL expressions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, batched
from operator import mul

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cofollow.scaling.scratch import materialize
from cofollow.scaling.skew import top_k

WORD_BITS = 63

_ROLE_COLUMNS = ["uid", "is_seed", "is_candidate"]


def compute_follow_signatures(edges: DataFrame) -> DataFrame:
    """Return ``fan, signature``. Fans whose edges match on all other columns get the same 128-bit signature."""
    columns = [name for name in edges.columns if name != "fan"]
    hashes = (F.bit_xor(F.xxhash64(F.lit(salt), *columns)) for salt in range(2))
    return edges.groupBy("fan").agg(F.concat_ws(":", *hashes).alias("signature"))


@dataclass(frozen=True)
class Giants:
    """Bitmask index of high-degree fans.

    ``members`` has ``fan, bit, speaks``, where ``speaks`` flags each group's representative, the only member whose
    edges are needed. ``copies`` holds the group size for each bit. ``masks`` has ``uid, is_seed, is_candidate,
    mask, audience`` for every account that a member follows.
    """

    members: DataFrame
    copies: Sequence[int]
    masks: DataFrame

    @classmethod
    def of(
        cls, edges: DataFrame, members: DataFrame, group_sizes: Sequence[int]
    ) -> "Giants":
        """Build the index by computing each account's bitmask."""
        word_exprs = (
            f"bit_or(IF(bit DIV {WORD_BITS} = {word_index}, shiftleft(1L, bit % {WORD_BITS}), 0L))"
            for word_index, _ in enumerate(batched(group_sizes, WORD_BITS))
        )
        edges_by_account = edges.join(members, "fan", "left").groupBy(_ROLE_COLUMNS)
        masks = edges_by_account.agg(
            F.expr(f"array({', '.join(word_exprs)}) AS mask"),
            F.count("*").alias("audience"),
        )
        return cls(
            members, group_sizes, materialize(masks.filter("array_max(mask) > 0"))
        )

    def masked(self, edges: DataFrame) -> DataFrame:
        """Return the edges of regular fans (null ``bit``) and group representatives, with ``mask`` and ``audience``."""
        return (
            edges.join(self.members, "fan", "left")
            .filter("speaks IS NOT FALSE")
            .join(self.masks, _ROLE_COLUMNS, "left")
        )

    def with_shared(self, pairs: DataFrame) -> DataFrame:
        """Add ``n_shared``: the number of members that follow both the seed ``uid`` and the candidate ``rec_uid``."""
        seed_masks = self.masks.filter("is_seed").select("uid", "mask")
        candidate_masks = self.masks.filter("is_candidate").selectExpr(
            "uid AS rec_uid", "mask AS rec_mask"
        )
        pairs_with_masks = pairs.join(seed_masks, "uid", "left").join(
            candidate_masks, "rec_uid", "left"
        )
        return pairs_with_masks.selectExpr(
            *pairs.columns, f"{self.count('mask', 'rec_mask')} AS n_shared"
        )

    def count(self, *mask_cols: str, weights: Sequence[int] | None = None) -> str:
        """Return SQL for the count, or total weight, of fans in the masks' intersection. Null masks count as empty."""
        values = list(map(mul, self.copies, weights)) if weights else self.copies
        terms = []
        # Sum the values one bit plane at a time, so that each plane needs only a single bit_count.
        for word_index, word_values in enumerate(batched(values, WORD_BITS)):
            intersection = " & ".join(
                f"{mask_col}[{word_index}]" for mask_col in mask_cols
            )
            digits = range(max(word_values).bit_length())
            planes = {
                digit: sum(
                    (value >> digit & 1) << bit for bit, value in enumerate(word_values)
                )
                for digit in digits
            }
            counts = [
                f"{1 << digit}L * bit_count({intersection} & {plane}L)"
                for digit, plane in planes.items()
                if plane
            ]
            terms.append(f"({' + '.join(counts) or '0L'})")
        return f"coalesce({' + '.join(terms)}, 0L)"

    def from_own_bit(self, mask_col: str) -> str:
        """Return SQL for the mask with all bits below the row's ``bit`` cleared."""
        shifts = (
            f"greatest(0, least({WORD_BITS}, bit - {offset}))"
            for offset in range(0, len(self.copies), WORD_BITS)
        )
        word_exprs = (
            f"shiftleft(shiftright({mask_col}[{word_index}], {shift}), {shift})"
            for word_index, shift in enumerate(shifts)
        )
        return f"array({', '.join(word_exprs)})"

    def count_from_own_bit(self) -> str:
        """Return SQL for the number of fans represented by the row's ``bit`` and all higher bits."""
        return lookup_by_bit_sql(list(accumulate(reversed(self.copies)))[::-1])


def lookup_by_bit_sql(values: Sequence[int]) -> str:
    """Return SQL that indexes ``values`` by the row's ``bit``."""
    return f"array({', '.join(f'{value:d}L' for value in values)})[bit]"


def prune_candidate_edges(
    edges: DataFrame,
    mask_col: str,
    order_by: Sequence[str],
    n: int,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Keep the group-to-candidate edges that can contribute to a seed's top ``n`` by shared high-degree fans.

    Candidates with the same mask follow the same ``order_by`` ranking for every seed, so only the top ``n`` qualify.
    Once ``n`` candidates have a mask flagged ``is_complete``, no later candidate qualifies, regardless of its mask.
    """
    group_keys = ["bit", *partition_by]
    top_per_mask = top_k(edges, [*group_keys, mask_col], order_by, n)
    cutoffs = top_per_mask.filter(f"is_complete AND rank = {n:d}").select(
        *group_keys, F.struct(*order_by).alias("cutoff")
    )
    is_within_cutoff = F.col("cutoff").isNull() | (
        F.struct(*order_by) <= F.col("cutoff")
    )
    return (
        top_per_mask.join(cutoffs, group_keys, "left")
        .filter(is_within_cutoff)
        .select(edges.columns)
    )
