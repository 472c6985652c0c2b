"""Constants and literals used in query plans."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit

# monotonically_increasing_id stores the row position in this many low bits, with the partition ID above them.
POSITION_BITS = 33


def array_literal(values: Sequence, data_type: str) -> Column:
    """Build one typed literal from a possibly nested or empty list. Much faster to plan than one per item."""
    return from_json(lit(json.dumps(values)), data_type)
