"""Protocol decoders. Each takes the payloads already labelled as its protocol, keyed by ``flow_id``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, posexplode


def explode_by_direction(payloads: DataFrame) -> DataFrame:
    """Return one row per non-empty payload, with its ``direction`` (0 source, 1 destination) and its bytes in ``side``."""
    exploded = payloads.select(
        "*", posexplode(array("spayload", "dpayload")).alias("direction", "side")
    )
    return exploded.filter("length(side) > 0").drop("spayload", "dpayload")
