"""Shot geometry on a 200 x 85 ft rink with nets at (+89, 0) and (-89, 0).

``rink_side`` is the side a club defends: a club defending ``left`` shoots at the net at +89.
Any other side, a missing one included, aims at -89, as in the source models.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NET_X = 89.0


def target_net_x(rink_side: Column, net_x: float = NET_X) -> Column:
    """x of the net a club attacks: +net_x when it defends ``left``, else -net_x."""
    return F.when(rink_side.eqNullSafe("left"), F.lit(net_x)).otherwise(F.lit(-net_x))


def distance_to_net(x: Column, y: Column, rink_side: Column, net_x: float = NET_X) -> Column:
    """Euclidean distance in feet to the target net; NULL when x or y is NULL."""
    n = target_net_x(rink_side, net_x)
    return F.sqrt((x - n) * (x - n) + y * y)


def angle_to_net(x: Column, y: Column, rink_side: Column, net_x: float = NET_X) -> Column:
    """Unsigned angle in degrees between the line to the target net and the long axis.

    It lies in [0, 90], also behind the net, and is NULL at the net itself or without a position.
    """
    n = target_net_x(rink_side, net_x)
    dist = distance_to_net(x, y, rink_side, net_x)
    ratio = F.least(F.abs(n - x) / dist, F.lit(1.0))
    return F.when(dist > 0, F.degrees(F.acos(ratio)))


def euclidean(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Straight-line distance between two points; NULL when any coordinate is NULL."""
    return F.sqrt((x1 - x2) * (x1 - x2) + (y1 - y2) * (y1 - y2))
