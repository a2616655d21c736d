"""Derived label columns over whole tables: categories, families, ordinals, weights, labels."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..functions import categories as C
from ..functions import formatting as fmt
from ..functions import sql as S


def algorithm_crypto_type(dim_algorithm: DataFrame) -> DataFrame:
    return dim_algorithm.select("sk_algorithm", C.infer_crypto_type("algorithm_name").alias("crypto_type"))


def algorithm_ranking_category(dim_algorithm: DataFrame) -> DataFrame:
    return dim_algorithm.select("sk_algorithm", C.ranking_category("algorithm_name").alias("category"))


def algorithm_tradeoff_category(dim_algorithm: DataFrame) -> DataFrame:
    return dim_algorithm.select("sk_algorithm", C.tradeoff_category("algorithm_name").alias("category"))


def algorithm_security_ordinal(dim_algorithm: DataFrame) -> DataFrame:
    return dim_algorithm.select("sk_algorithm", C.security_ordinal("security_level").alias("x_level"))


def hardware_environment_type(dim_hardware: DataFrame) -> DataFrame:
    return dim_hardware.select("sk_hardware", C.infer_environment_type("provider").alias("environment_type"))


def operation_functional(dim_operation: DataFrame) -> DataFrame:
    return dim_operation.select("sk_operation",
                                C.functional_operation("operation_name").alias("functional_operation"))


def fact_key_size_weight(fact: DataFrame) -> DataFrame:
    return fact.select("sk_benchmark", C.key_size_weight("key_size_bytes").alias("weight"))


def fact_metric_labels(fact: DataFrame) -> DataFrame:
    """Brazilian-style labels of latency, hybrid overhead and iterations."""
    return fact.select("sk_benchmark", fmt.human_ms("latencia_ms").alias("ms_label"),
                       fmt.human_pct("overhead_hibrido_pct").alias("pct_label"),
                       fmt.human_n("iterations").alias("n_label"))


def raw_category(raw: DataFrame) -> DataFrame:
    return raw.select("source_file", "row_index", C.normalize_category("tipo_cripto").alias("category"))


def raw_family(raw: DataFrame) -> DataFrame:
    return raw.select("source_file", "row_index",
                      C.extract_family("algoritmo", "tipo_cripto").alias("family"))


INFER_CRYPTO_TYPE_SQL = f"SELECT sk_algorithm, {S.infer_crypto_type_sql('algorithm_name')} AS crypto_type FROM dim_algorithm"
RANKING_CATEGORY_SQL = f"SELECT sk_algorithm, {S.ranking_category_sql('algorithm_name')} AS category FROM dim_algorithm"
TRADEOFF_CATEGORY_SQL = f"SELECT sk_algorithm, {S.tradeoff_category_sql('algorithm_name')} AS category FROM dim_algorithm"
SECURITY_ORDINAL_SQL = f"SELECT sk_algorithm, {S.security_ordinal_sql('security_level')} AS x_level FROM dim_algorithm"
INFER_ENVIRONMENT_TYPE_SQL = (f"SELECT sk_hardware, {S.infer_environment_type_sql('provider')} AS environment_type "
                              "FROM dim_hardware")
FUNCTIONAL_OPERATION_SQL = (f"SELECT sk_operation, {S.functional_operation_sql('operation_name')} "
                            "AS functional_operation FROM dim_operation")
KEY_SIZE_WEIGHT_SQL = f"SELECT sk_benchmark, {S.key_size_weight_sql('key_size_bytes')} AS weight FROM fact_benchmark"


def _br_sql(e: str, decimals: int) -> str:
    return f"translate(format('{{:,.{decimals}f}}', CAST({e} AS DOUBLE)), ',.', '.,')"


FORMAT_METRICS_SQL = f"""
SELECT sk_benchmark,
       coalesce({_br_sql('latencia_ms', 3)} || ' ms', '--') AS ms_label,
       coalesce({_br_sql('overhead_hibrido_pct', 1)} || '%', '--') AS pct_label,
       coalesce({_br_sql('iterations', 0)}, '--') AS n_label
FROM fact_benchmark
"""


def _scan_sql(body: str) -> str:
    from ..sources.workbooks import with_scan
    return with_scan(body)


NORMALIZE_CATEGORY_SQL = _scan_sql(f"SELECT source_file, row_index, {S.normalize_category_sql('tipo_cripto')} AS category FROM scan")


def _family_sql() -> str:
    n = "coalesce(algoritmo, 'None')"
    cat = S.normalize_category_sql("tipo_cripto")
    plain = " ".join(f"WHEN contains({n}, {S.quote(m)}) THEN {S.quote(m)}" for m in C.FAMILY_MARKERS)
    ecdsa = " OR ".join(f"contains({n}, {S.quote(m)})" for m in C.ECDSA_MARKERS)
    return (f"CASE WHEN {cat} = 'hybrid' THEN (CASE WHEN contains({n}, 'ML-KEM') THEN 'Hybrid-KEM' "
            f"WHEN contains({n}, 'ML-DSA') THEN 'Hybrid-Sign' ELSE 'Hybrid' END) "
            f"ELSE (CASE {plain} WHEN {ecdsa} THEN 'ECDSA' ELSE 'Other' END) END")


EXTRACT_FAMILY_SQL = _scan_sql(f"SELECT source_file, row_index, {_family_sql()} AS family FROM scan")
