"""Labels, flags and rounded percentages."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetrecon.spec import VIEW_STATES


def management_state(in_sccm="in_sccm", in_intune="in_intune", labels=VIEW_STATES) -> Column:
    """Label of a presence-flag pair.  ``labels`` gives the texts for (1,1), (1,0), (0,1) and
    any other pair; the other label may be None."""
    s = F.col(in_sccm) if isinstance(in_sccm, str) else in_sccm
    i = F.col(in_intune) if isinstance(in_intune, str) else in_intune
    both, onprem_only, cloud_only, other = labels
    expr = (
        F.when((s == 1) & (i == 1), F.lit(both))
        .when((s == 1) & (i == 0), F.lit(onprem_only))
        .when((s == 0) & (i == 1), F.lit(cloud_only))
    )
    return expr.otherwise(F.lit(other)) if other is not None else expr


def percent_2dp(part: Column, whole: Column) -> Column:
    """part * 100 / whole as decimal(5,2), rounded half up with exact decimal arithmetic;
    NULL when whole is 0."""
    num = part.cast("decimal(20,0)") * F.lit(Decimal(100))
    return F.round(F.try_divide(num, whole.cast("decimal(20,0)")), 2).cast("decimal(5,2)")
