"""Column expressions for the association scores.

PMI follows Church and Hanks (1990); NPMI follows Bouma (2009):

    left_info = ln(n) - ln(c1)
    pmi       = (ln(c12) - ln(c2)) + left_info
    npmi      = pmi / -ln(c12 / n)

Scores are NULL (never NaN or infinite) where they are undefined: a zero
pair count, or a group whose only occurrences belong to one pair.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def left_info(n: Column, c1: Column) -> Column:
    return F.when(c1 > 0, F.log(n.cast("double")) - F.log(c1.cast("double")))


def pmi(c12: Column, c1: Column, c2: Column, n: Column) -> Column:
    return F.when(
        (c12 > 0) & (c2 > 0),
        (F.log(c12.cast("double")) - F.log(c2.cast("double"))) + left_info(n, c1),
    )


def npmi(c12: Column, c1: Column, c2: Column, n: Column) -> Column:
    share = c12.cast("double") / n.cast("double")
    return F.when((c12 > 0) & (c12 != n), pmi(c12, c1, c2, n) / -F.log(share))


def relative(score: Column, score_sum: Column) -> Column:
    """A score's share of its group's score sum; NULL when the sum is 0."""
    return F.when(score_sum != 0, score / score_sum)


def log_likelihood(c12: Column, c1: Column, c2: Column, n: Column) -> Column:
    """Dunning's log-likelihood ratio of a pair's two-by-two table of counts.

    It grows with the evidence: the same proportions at ten times the counts
    give ten times the ratio.  Cells without occurrences add nothing.
    """
    c12, c1, c2, n = (c.cast("double") for c in (c12, c1, c2, n))

    def cell(observed: Column, row: Column, column: Column) -> Column:
        ratio = F.try_divide(observed * n, row * column)
        return F.when(observed > 0, observed * F.log(ratio)).otherwise(0.0)

    return 2 * (cell(c12, c1, c2) + cell(c1 - c12, c1, n - c2)
                + cell(c2 - c12, n - c1, c2) + cell(n - c1 - c2 + c12, n - c1, n - c2))


def is_perfect(c12: Column, c1: Column, c2: Column) -> Column:
    """Both words occur only with each other; judged on the integer counts."""
    return (c12 > 0) & (c12 == c1) & (c12 == c2)


def rounded(score: Column, digits: int = 9) -> Column:
    """Scores are compared after rounding, so engines agree on ties."""
    return F.round(score, digits)
