"""Fixed schemas of the star tables, the raw sheet and the flat measurement table."""

from __future__ import annotations

from pyspark.sql import types as T

DIM_ALGORITHM = T.StructType([
    T.StructField("sk_algorithm", T.IntegerType(), False),
    T.StructField("algorithm_name", T.StringType(), False),
    T.StructField("algorithm_family", T.StringType()),
    T.StructField("security_level", T.StringType()),
])

DIM_OPERATION = T.StructType([
    T.StructField("sk_operation", T.IntegerType(), False),
    T.StructField("operation_name", T.StringType(), False),
])

DIM_HARDWARE = T.StructType([
    T.StructField("sk_hardware", T.IntegerType(), False),
    T.StructField("provider", T.StringType()),
    T.StructField("cpu_model", T.StringType()),
    T.StructField("vcpu", T.IntegerType()),
    T.StructField("ram_gb", T.DecimalType(5, 2)),
    T.StructField("os", T.StringType()),
    T.StructField("environment_type", T.StringType()),
])

FACT_BENCHMARK = T.StructType([
    T.StructField("sk_benchmark", T.LongType(), False),
    T.StructField("sk_algorithm", T.IntegerType(), False),
    T.StructField("sk_operation", T.IntegerType(), False),
    T.StructField("sk_hardware", T.IntegerType(), False),
    T.StructField("payload_kb", T.DecimalType(6, 2)),
    T.StructField("key_size_bytes", T.IntegerType()),
    T.StructField("latencia_ms", T.DoubleType(), False),
    T.StructField("iterations", T.IntegerType()),
    T.StructField("vt_classico_pct", T.FloatType()),
    T.StructField("overhead_hibrido_pct", T.FloatType()),
])

STAR_TABLES = {
    "dim_algorithm": DIM_ALGORITHM,
    "dim_operation": DIM_OPERATION,
    "dim_hardware": DIM_HARDWARE,
    "fact_benchmark": FACT_BENCHMARK,
}

# Fact sheet of a star workbook: same keys, workbook measure names, no iterations.
SHEET_FACT_COLUMNS = [
    ("sk_benchmark", T.LongType()), ("sk_algorithm", T.LongType()),
    ("sk_operation", T.LongType()), ("sk_hardware", T.LongType()),
    ("payload_kb", T.DoubleType()), ("key_size_bytes", T.DoubleType()),
    ("execution_time_ms", T.DoubleType()), ("memory_usage_mb", T.DoubleType()),
    ("cpu_usage_percent", T.DoubleType()), ("variation_pct", T.DoubleType()),
    ("overhead_pct", T.DoubleType()),
]

# Headers of the raw measurement sheet, in sheet order; every cell is read as text.
RAW_SHEET_NAME = "Dados Brutos"
RAW_HEADERS = [
    "algoritmo", "operacao", "Provedor", "processador", "payload_kb", "latencia_ms",
    "tamanho_chave_bytes", "iteracoes", "vs_classico_pct", "overhead_hibrido_pct",
    "nivel_seguranca", "tipo_cripto", "tipo_ambiente", "ram_gb", "vcpu",
    "sistema_operacional", "observacao",
]
RAW_ROWS = T.StructType(
    [T.StructField("source_file", T.StringType(), False),
     T.StructField("row_index", T.LongType(), False)]
    + [T.StructField(h, T.StringType()) for h in RAW_HEADERS])

# The flat measurement table every analysis reads.
FLAT_TEXT_COLUMNS = ["library", "crypto_type", "security_level", "operation", "environment",
                     "environment_type", "processor"]
FLAT = T.StructType([
    T.StructField("library", T.StringType()),
    T.StructField("crypto_type", T.StringType()),
    T.StructField("security_level", T.StringType()),
    T.StructField("operation", T.StringType()),
    T.StructField("environment", T.StringType()),
    T.StructField("environment_type", T.StringType()),
    T.StructField("processor", T.StringType()),
    T.StructField("ram_gb", T.DoubleType()),
    T.StructField("operating_system", T.StringType()),
    T.StructField("vcpu", T.DoubleType()),
    T.StructField("response_ms", T.DoubleType()),
    T.StructField("payload_kb", T.DoubleType()),
    T.StructField("key_size_bytes", T.DoubleType()),
    T.StructField("iterations", T.DoubleType()),
    T.StructField("vs_classic_pct", T.DoubleType()),
    T.StructField("hybrid_overhead_pct", T.DoubleType()),
    T.StructField("row_order", T.LongType()),
])
FLAT_COLUMNS = [f.name for f in FLAT.fields]
FLAT_NUMERIC = ["response_ms", "payload_kb", "key_size_bytes", "iterations", "vs_classic_pct",
                "hybrid_overhead_pct", "ram_gb", "vcpu"]
