"""Tables that are updated incrementally, from a stream or from individual batches.

They accept arbitrarily late data, so a watermark can't bound their state. Each therefore keeps its state in
the stored table itself and merges a batch into only the affected part of the table.
"""
