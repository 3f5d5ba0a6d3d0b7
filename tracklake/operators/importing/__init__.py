"""Import pipeline steps, in the order ``tracklake.plans.imports`` runs them.

1. ``snapshots`` queues incoming snapshots. Each pending snapshot gets a ``turn``, its 1-based
   sequence number in its library's import order. Turn 0 represents the data already stored.
2. ``validation`` finds the rows that make a snapshot invalid.
3. ``catalogue`` resolves rows to existing or new artists and albums.
4. ``contests`` resolves the few conflicts between external ids for the same song, turn by turn,
   using the rules in ``matching``. This determines which snapshots conflict and which are imported.
5. ``merge`` converts the rows of all imported snapshots into tracks and plays in one pass.

No step writes to the warehouse, so all of them can be used in a dry run.
"""
