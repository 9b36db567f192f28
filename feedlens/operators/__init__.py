"""DataFrame-to-DataFrame operators.

All operators follow three conventions. Raw events are partially aggregated before any shuffle, so a
hot key (user or post) reaches the next stage as one row per task. Window partitions are bounded in
size by the date range or a fixed number of blocks. Nothing is broadcast unless its size has been
checked.
"""
