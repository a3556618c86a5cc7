"""Polynomial fingerprints of turn sequences that can be concatenated without access to the original turns.

A fingerprint (the monoid *product*) is a struct of `n_turns`, `n_words` and `lanes`. Each lane is a polynomial hash
of the turn hashes with its own base. Fingerprints form a monoid: applying `combine` to the fingerprints of two
sequences gives the fingerprint of their concatenation.
"""

import functools
import zlib
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar import settings
from halfstar.llm.staging import store
from halfstar.sources.scratch import drop_materialized

_TURNS_PER_SEGMENT = 1024


@dataclass(frozen=True)
class TurnMonoid:
    """`n_lanes` polynomial hashes modulo a prime `modulus` below 2^31. The defaults give a 124-bit fingerprint."""

    n_lanes: int = 4
    modulus: int = 2**31 - 1

    def identity(self) -> Column:
        """Return the fingerprint of the empty sequence."""
        return self._product("0", "0", ["0"] * self.n_lanes)

    def of_turn(self, reference: str, n_words: str) -> Column:
        """Return the fingerprint of a single turn."""
        return self._product(
            "1",
            n_words,
            (f"xxhash64({lane}, {reference})" for lane in range(self.n_lanes)),
        )

    def combine(self, left: str, right: str) -> Column:
        """Return the fingerprint of the turns of `left` followed by those of `right`."""
        lanes = (
            f"{left}.lanes[{lane}] + {self._shifted(right, lane, f'{left}.n_turns')}"
            for lane in range(self.n_lanes)
        )
        return self._product(
            f"{left}.n_turns + {right}.n_turns",
            f"{left}.n_words + {right}.n_words",
            lanes,
        )

    def with_products_before(self, turns: DataFrame, *sequence_cols: str) -> DataFrame:
        """Materialize `turns` with a `before` column: the fingerprint of all earlier `turn`s in the same sequence.

        Sequences are keyed by `sequence_cols` and ordered by the zero-based `index`. Prefix sums are computed per
        segment and then combined, so a long sequence is spread across tasks.
        """
        terms = {
            f"lane_{lane}": self._shifted("turn", lane, "index")
            for lane in range(self.n_lanes)
        }
        terms = {"words": "turn.n_words"} | terms
        segment_size = min(_TURNS_PER_SEGMENT, settings.group_rows(turns.sparkSession))
        term_exprs = [f"{term} AS {name}" for name, term in terms.items()]
        terms_df = store(
            turns.selectExpr("*", f"index DIV {segment_size} AS segment", *term_exprs)
        )

        def with_prefix_sums(df: DataFrame, *window_cols: str) -> DataFrame:
            window = (
                Window.partitionBy(*window_cols[:-1])
                .orderBy(window_cols[-1])
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            return df.withColumns(
                {name: F.zeroifnull(F.sum(name).over(window)) for name in terms}
            )

        sums = [(F.sum(name) % self.modulus).alias(name) for name in terms]
        offsets_df = with_prefix_sums(
            terms_df.groupBy(*sequence_cols, "segment").agg(*sums),
            *sequence_cols,
            "segment",
        ).filter("segment > 0")
        offsets_df = offsets_df.select(
            *sequence_cols, "segment", F.struct(*terms).alias("carried")
        )
        prefix_df = with_prefix_sums(terms_df, *sequence_cols, "segment", "index").join(
            offsets_df, [*sequence_cols, "segment"], "left"
        )
        n_words, *lanes = (f"{name} + zeroifnull(carried.{name})" for name in terms)
        prefix_df = store(
            prefix_df.select(
                *turns.columns, self._product("index", n_words, lanes).alias("before")
            )
        )
        drop_materialized(terms_df)
        return prefix_df

    def _product(self, n_turns: str, n_words: str, lanes: Iterable[str]) -> Column:
        lanes_sql = ", ".join(f"int(pmod({lane}, {self.modulus}))" for lane in lanes)
        return F.expr(
            f"struct(bigint({n_turns}) AS n_turns, bigint({n_words}) AS n_words, array({lanes_sql}) AS lanes)"
        )

    def _shifted(self, fingerprint: str, lane: int, n_turns: str) -> str:
        """Build SQL that multiplies a lane of `fingerprint` by `base ** n_turns`, one exponent hex digit at a time."""
        base = 2 + zlib.crc32(b"%d" % lane) % (self.modulus - 2)

        def multiply_by_digit_power(acc: str, shift: int) -> str:
            powers = ", ".join(
                f"{pow(base, digit << shift, self.modulus)}L" for digit in range(16)
            )
            digit_sql = f"int(shiftright({n_turns} % {self.modulus - 1}, {shift}) & 15)"
            return f"{acc} * array({powers})[{digit_sql}] % {self.modulus}"

        return functools.reduce(
            multiply_by_digit_power,
            range(0, self.modulus.bit_length(), 4),
            f"{fingerprint}.lanes[{lane}]",
        )
