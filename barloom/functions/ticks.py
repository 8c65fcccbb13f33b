"""Message types and field ids of the live feed."""

from enum import IntEnum

from pyspark.sql import Column
from pyspark.sql.functions import array_position, col, get

# Values of real_type.
TRADE = "주식체결"
SESSION_SIGNAL = "장시작시간"


class Field(IntEnum):
    """Field ids used by the jobs. The remaining ids are defined in the codebook."""

    PRICE = 10
    NET_CHANGE = 11
    CHANGE_RATE = 12
    QUANTITY = 15
    SIGNAL_TIME = 20
    BEST_ASK = 27
    BEST_BID = 28
    TIME_TO_OPEN = 214
    SESSION_STATE = 215


def tick_field(fid: int) -> Column:
    """Return the raw value of a tick's first entry with the given field id, or null if there is none.

    The lookup is by position because a lambda would disable whole-stage code generation.
    """
    position = array_position(col("tick_fields.fid"), int(fid)).cast("int")
    return get("tick_fields", position - 1)["val"]
