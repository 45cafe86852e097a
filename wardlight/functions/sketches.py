"""HyperLogLog sketches for approximate distinct patient counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**14 registers: 16 KB at most, with a standard error of 0.8%.
_LOG2_REGISTERS = 14


def patient_sketch() -> Column:
    """Aggregate the distinct non-null `patient_id` values into a HyperLogLog sketch."""
    return F.hll_sketch_agg("patient_id", _LOG2_REGISTERS)
