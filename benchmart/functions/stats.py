"""Statistics that Spark lacks as built-ins, written as native expressions.

The 95% Student-t critical value has no Spark function. It is a literal table for 1 to 100
degrees of freedom and a four-term Cornish-Fisher expansion in 1/df above that
(Abramowitz and Stegun 26.7.5), which agrees with the exact quantile to about 1e-10 there.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of

# 0.975 quantile of Student's t for 1..100 degrees of freedom, in order
# (computed with the TDistribution class of Apache Commons Math).
T975 = [
    12.706204736174746, 4.302652729698313, 3.1824463048574763, 2.7764451050184613, 2.570581835636347,
    2.4469118511450048, 2.3646242515928266, 2.3060041352042036, 2.262157162798239, 2.228138851986303,
    2.2009851600916632, 2.178812829667249, 2.160368656462809, 2.1447866879178186, 2.131449545559789,
    2.119905299221265, 2.1098155778333254, 2.1009220402410467, 2.0930240544083145, 2.08596344726587,
    2.079613844727686, 2.0738730679040294, 2.0686576104190486, 2.063898561628026, 2.0595385527533003,
    2.0555294386428744, 2.051830516480284, 2.048407141795248, 2.045229642132707, 2.042272456301238,
    2.0395134463964073, 2.0369333434600985, 2.0345152974493397, 2.0322445093177173, 2.030107928250344,
    2.0280940009804502, 2.0261924630291057, 2.0243941639119707, 2.0226909200367595, 2.0210753903062706,
    2.0195409704413736, 2.018081702818437, 2.016692199227819, 2.015367574443758, 2.0141033888808457,
    2.0128955989194277, 2.0117405137297637, 2.010634757624228, 2.0095752371292344, 2.0085591121007544,
    2.0075837703158292, 2.0066468050616875, 2.005745995317868, 2.0048792881880555, 2.0040447832891393,
    2.003240718847866, 2.0024654592910003, 2.001717484145229, 2.0009953780882594, 2.000297822014252,
    1.9996235849949362, 1.9989715170333742, 1.998340542520737, 1.9977296543176892, 1.9971379083919978,
    1.996564418952308, 1.9960083540252895, 1.9954689314298337, 1.9949454151072241, 1.9944371117711757,
    1.9939433678456153, 1.9934635666618663, 1.9929971258867805, 1.9925434951700323, 1.9921021539837591,
    1.9916726096188373, 1.9912543953554402, 1.9908470687718374, 1.9904502101835708, 1.9900634212013812,
    1.9896863233975224, 1.989318557071054, 1.9889597801036802, 1.9886096668984345, 1.9882679073943037,
    1.9879342061506173, 1.9876082814953253, 1.9872898647322268, 1.9869786994022698, 1.9866745405948236,
    1.986377154304862, 1.986086316832686, 1.985801814222805, 1.9855234417391214, 1.9852510033736632,
    1.9849843113863774, 1.9847231858737606, 1.9844674543642054, 1.9842169514381818, 1.9839715183714557,
]

# 0.975 quantile of the standard normal distribution.
Z975 = 1.959963984540054


def _expansion_terms(z: float) -> list[float]:
    return [
        (z ** 3 + z) / 4.0,
        (5 * z ** 5 + 16 * z ** 3 + 3 * z) / 96.0,
        (3 * z ** 7 + 19 * z ** 5 + 17 * z ** 3 - 15 * z) / 384.0,
        (79 * z ** 9 + 776 * z ** 7 + 1482 * z ** 5 - 1920 * z ** 3 - 945 * z) / 92160.0,
    ]


def t975(df: Column | str) -> Column:
    """Two-sided 95% Student-t critical value for ``df`` degrees of freedom (NULL if df < 1)."""
    d = col_of(df).cast("double")
    g = _expansion_terms(Z975)
    expansion = F.lit(Z975) + g[0] / d + g[1] / (d * d) + g[2] / (d * d * d) + g[3] / (d * d * d * d)
    table = F.array(*[F.lit(v) for v in T975])
    return (F.when(d < 1, F.lit(None).cast("double"))
            .when(d <= len(T975), F.element_at(table, d.cast("int")))
            .otherwise(expansion))


def ci95(stddev_samp: Column | str, n: Column | str) -> Column:
    """Half-width of the 95% t interval of a mean; 0.0 when fewer than two values."""
    s, k = col_of(stddev_samp), col_of(n)
    return F.when(k >= 2, s / F.sqrt(k.cast("double")) * t975(k - 1)).otherwise(F.lit(0.0))


def t975_sql(df_sql: str) -> str:
    """The same critical value as a DuckDB SQL expression over ``df_sql``."""
    g = _expansion_terms(Z975)
    d = f"CAST({df_sql} AS DOUBLE)"
    table = "[" + ", ".join(repr(v) for v in T975) + "]"
    expansion = (f"({Z975!r} + {g[0]!r} / {d} + {g[1]!r} / ({d} * {d}) + {g[2]!r} / ({d} * {d} * {d})"
                 f" + {g[3]!r} / ({d} * {d} * {d} * {d}))")
    return (f"(CASE WHEN {d} < 1 THEN NULL WHEN {d} <= {len(T975)} "
            f"THEN {table}[CAST({df_sql} AS INTEGER)] ELSE {expansion} END)")


def ci95_sql(stddev_sql: str, n_sql: str) -> str:
    """The interval half-width as a DuckDB SQL expression."""
    return (f"(CASE WHEN {n_sql} >= 2 THEN {stddev_sql} / sqrt({n_sql}) * {t975_sql(f'({n_sql}) - 1')}"
            f" ELSE 0.0 END)")
