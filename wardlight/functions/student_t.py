"""Tail probabilities of Student's t distribution, for which Spark has no built-in function."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STEP = 1 / 16
_NODES_PER_SIDE = 64


def two_sided_p_value(t: Column, dof: Column) -> Column:
    """Return P(|T| >= |t|) for `dof` >= 1 degrees of freedom, which may be fractional.

    Substituting t = sqrt(dof) sinh(s / sqrt(dof)) makes the density proportional to
    cosh(s / sqrt(dof))^-dof, a smooth bell curve of roughly unit width for any dof. The p-value
    is the fraction of its area beyond s, so the gamma-function normalizing constant cancels.
    """
    sqrt_dof = F.sqrt(dof)
    return _integrate_tail(
        sqrt_dof * _asinh(F.abs(t) / sqrt_dof), dof
    ) / _integrate_tail(F.lit(0), dof)


def _asinh(x: Column) -> Column:
    """Compute asinh for x >= 0. Spark's loses precision near 0, where x falls for large samples."""
    return F.log1p(x + x * (x / (1 + F.hypot(x, 1.0))))


def _integrate_tail(start: Column, dof: Column) -> Column:
    """Integrate over [start, inf) by double-exponential quadrature (Takahasi and Mori, 1974)."""

    def add_term(acc: Column, node: Column) -> Column:
        decay = F.exp(-node * _STEP)
        offset = F.exp(node * _STEP - decay)
        scaled_t = F.sinh((start + offset) / F.sqrt(dof))
        density = F.exp(-dof / 2 * F.log1p(F.pow(scaled_t, 2)))
        return acc + density * offset * (1 + decay) * _STEP

    nodes = F.sequence(F.lit(-_NODES_PER_SIDE), F.lit(_NODES_PER_SIDE))
    return F.aggregate(nodes, F.lit(0.0), add_term)
