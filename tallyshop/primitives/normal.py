"""Standard normal quantile function (inverse CDF), which Spark lacks, using built-in expressions.

It follows M. J. Wichura, "Algorithm AS 241: The Percentage Points of the Normal Distribution",
Applied Statistics 37 (1988), and is accurate to about sixteen digits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The paper's coefficients as (numerator, denominator) pairs, in order of increasing degree.
CENTRAL_COEFFICIENTS = (
    (3.3871328727963666080, 1.0),
    (133.14166789178437745, 42.313330701600911252),
    (1971.5909503065514427, 687.18700749205790830),
    (13731.693765509461125, 5394.1960214247511077),
    (45921.953931549871457, 21213.794301586595867),
    (67265.770927008700853, 39307.895800092710610),
    (33430.575583588128105, 28729.085735721942674),
    (2509.0809287301226727, 5226.4952788528545610),
)
NEAR_TAIL_COEFFICIENTS = (
    (1.42343711074968357734, 1.0),
    (4.63033784615654529590, 2.05319162663775882187),
    (5.76949722146069140550, 1.67638483018380384940),
    (3.64784832476320460504, 6.89767334985100004550e-1),
    (1.27045825245236838258, 1.48103976427480074590e-1),
    (2.41780725177450611770e-1, 1.51986665636164571966e-2),
    (2.27238449892691845833e-2, 5.47593808499534494600e-4),
    (7.74545014278341407640e-4, 1.05075007164441684324e-9),
)
FAR_TAIL_COEFFICIENTS = (
    (6.65790464350110377720, 1.0),
    (5.46378491116411436990, 5.99832206555887937690e-1),
    (1.78482653991729133580, 1.36929880922735805310e-1),
    (2.96560571828504891230e-1, 1.48753612908506148525e-2),
    (2.65321895265761230930e-2, 7.86869131145613259100e-4),
    (1.24266094738807843860e-3, 1.84631831751005468180e-5),
    (2.71155556874348757815e-5, 1.42151175831644588870e-7),
    (2.01033439929228813265e-7, 2.04426310338993978564e-15),
)


def _evaluate_rational(
    x: Column, coefficients: Sequence[tuple[float, float]]
) -> Column:
    numerator, denominator = coefficients[-1]
    for numerator_coeff, denominator_coeff in reversed(coefficients[:-1]):
        numerator = x * numerator + numerator_coeff
        denominator = x * denominator + denominator_coeff
    return numerator / denominator


def with_normal_quantile(df: DataFrame, name: str, probability: Column) -> DataFrame:
    """Add the standard normal quantile of ``probability`` as column ``name``.

    Each intermediate result gets its own column. As a single expression, the generated code is too
    large for the JVM to JIT-compile and runs several times slower.
    """
    p = F.col("_p")
    tail_distance = F.col("_depth")
    x = F.col("_x")
    offset = p - 0.5
    in_center = F.abs(offset) <= 0.425
    in_near_tail = tail_distance <= 5
    argument = F.when(in_center, 0.180625 - offset * offset).when(
        in_near_tail, tail_distance - 1.6
    )
    quantile = (
        F.when(in_center, offset * _evaluate_rational(x, CENTRAL_COEFFICIENTS))
        .when(
            in_near_tail,
            F.signum(offset) * _evaluate_rational(x, NEAR_TAIL_COEFFICIENTS),
        )
        .otherwise(F.signum(offset) * _evaluate_rational(x, FAR_TAIL_COEFFICIENTS))
    )
    return (
        df.withColumn("_p", probability)
        .withColumn("_depth", F.sqrt(-F.log(F.least(p, 1 - p))))
        .withColumn("_x", argument.otherwise(tail_distance - 5))
        .withColumn(name, quantile)
        .drop("_p", "_depth", "_x")
    )


def filliben_position(rank: Column, count: Column) -> Column:
    """Estimate the uniform order statistic median for ``rank`` of ``count`` (Filliben, 1975)."""
    last_position = F.pow(0.5, 1 / count)
    return (
        F.when(2 * rank == count + 1, 0.5)
        .when(rank == count, last_position)
        .when(rank == 1, 1 - last_position)
        .otherwise((rank - 0.3175) / (count + 0.365))
    )
