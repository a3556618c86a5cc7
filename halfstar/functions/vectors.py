"""Vector arithmetic on fixed-length `array<double>` columns.

Expressions are unrolled per element so that they benefit from code generation; Spark interprets
`zip_with` and `aggregate` instead of compiling them.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(left: str, right: str, length: int) -> Column:
    """Return the dot product, or null if either vector is null."""
    return F.expr(" + ".join(f"{left}[{i}] * {right}[{i}]" for i in range(length)))


def norm(vector: str, length: int) -> Column:
    """Return the Euclidean (L2) norm."""
    return F.sqrt(dot(vector, vector, length))


def elementwise(template: str, length: int) -> Column:
    """Build a vector from the SQL expression `template`, substituting each element's index for `{i}`.

    The expression may be an aggregate: `elementwise("sum(weight * vector[{i}])", 8)`.
    """
    return F.expr(f"array({', '.join(template.format(i=i) for i in range(length))})")


def l2_normalize(vector: str, length: int) -> Column:
    """Scale the vector to unit length. The zero vector is returned unchanged."""
    l2_norm = norm(vector, length)
    return F.when(
        l2_norm > 0, F.transform(vector, lambda element: element / l2_norm)
    ).otherwise(F.col(vector))
