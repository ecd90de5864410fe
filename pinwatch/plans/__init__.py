"""Pipeline jobs: each reads its inputs, runs operators, publishes outputs and returns metrics.

The metrics are small dictionaries of plain values. They are also logged under `pinwatch`.
"""
