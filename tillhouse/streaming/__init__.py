"""Structured Streaming jobs that update tables incrementally.

Each job processes the new data in its source and stops. It can be interrupted at any point and restarted
without losing or duplicating rows. No job uses a watermark: late changes are always applied, and results do
not depend on arrival order or batch boundaries. For that reason, state that grows with the number of keys is
persisted in tables rather than in the executors' state stores.
"""
