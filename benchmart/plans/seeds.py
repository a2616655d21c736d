"""The fixed seed rows of the three dimensions, created with an empty warehouse.

They equal the reference star schema's seeds: 23 algorithms, 7 operations, 11 machines.
"""

from __future__ import annotations

from decimal import Decimal

# (sk_algorithm, algorithm_name, algorithm_family, security_level)
SEED_ALGORITHMS = [
    (1, "ECDSA-P256", "ECC", "Classico"),
    (2, "RSA-2048", "RSA", "Classico"),
    (3, "ML-DSA-44", "ML-DSA", "L3"),
    (4, "ML-DSA-65", "ML-DSA", "L3"),
    (5, "ML-DSA-87", "ML-DSA", "L5"),
    (6, "ML-KEM-1024", "ML-KEM", "L5"),
    (7, "ML-KEM-512", "ML-KEM", "L1"),
    (8, "ML-KEM-768", "ML-KEM", "L3"),
    (9, "SLH-DSA-SHA2-128s", "SLH-DSA", "L1"),
    (10, "SLH-DSA-SHA2-192s", "SLH-DSA", "L3"),
    (11, "SLH-DSA-SHA2-256s", "SLH-DSA", "L5"),
    (12, "SLH-DSA-SHAKE-128s", "SLH-DSA", "L1"),
    (13, "SLH-DSA-SHAKE-192s", "SLH-DSA", "L3"),
    (14, "SLH-DSA-SHAKE-256s", "SLH-DSA", "L5"),
    (15, "P256+ML-DSA-44", "P256+ML-DSA", "Classico"),
    (16, "P256+ML-DSA-65", "P256+ML-DSA", "Classico"),
    (17, "P256+ML-DSA-87", "P256+ML-DSA", "Classico"),
    (18, "P256+ML-KEM-1024", "P256+ML-KEM", "Classico"),
    (19, "P256+ML-KEM-512", "P256+ML-KEM", "Classico"),
    (20, "P256+ML-KEM-768", "P256+ML-KEM", "Classico"),
    (21, "RSA2048+ML-DSA-44", "RSA2048+ML-DSA", "L2"),
    (22, "RSA2048+ML-DSA-65", "RSA2048+ML-DSA", "L3"),
    (23, "RSA2048+ML-DSA-87", "RSA2048+ML-DSA", "L5"),
]

# (sk_operation, operation_name)
SEED_OPERATIONS = [
    (1, "keygen"), (2, "sign"), (3, "verify"), (4, "decrypt"), (5, "encrypt"), (6, "decap"), (7, "encap"),
]

# (sk_hardware, provider, cpu_model, vcpu, ram_gb, os, environment_type)
SEED_HARDWARE = [
    (1, "Local", "Apple M2", None, Decimal("16.00"), "MacOS", "local"),
    (2, "Local", "Ryzen7 5825U", None, Decimal("32.00"), "Ubuntu", "local"),
    (3, "Local", "Ryzen5 5600X", None, Decimal("32.00"), "Windows11", "local"),
    (4, "Local", "Ryzen9 7900", None, Decimal("32.00"), "Windows11", "local"),
    (5, "Local", "i5 11300H", None, Decimal("12.00"), "Windows11", "local"),
    (6, "Local", "i5 1235U", None, Decimal("32.00"), "Windows11", "local"),
    (7, "Local", "i7 13700F", None, Decimal("32.00"), "Windows11", "local"),
    (8, "AWS EC2", "Intel Xeon Platinum 8259CL", 2, Decimal("1.00"), "Amazon Linux 2023", "cloud"),
    (9, "Azure", "Intel Xeon Platinum 8370C", 2, Decimal("7.80"), "Linux Ubuntu/Debian", "cloud"),
    (10, "Hostinger VPS", "AMD EPYC 9354P", 2, Decimal("8.00"), "Ubuntu 24.04", "cloud"),
    (11, "Google Cloud Platform", "Intel Xeon 2.20GHz", 2, Decimal("0.97"), "Debian 12", "cloud"),
]
