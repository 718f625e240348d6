"""Tables maintained incrementally with Structured Streaming.

The registry can report terms years late, so no watermark could safely evict a key and Spark's state store
would grow without bound. State is kept in the output table instead. Each micro-batch is reduced to one partial
aggregate per key and upserted with its batch ID. Merging is commutative and associative, so results do not depend
on late data or batch boundaries. A batch replayed after a restart is detected by its ID and skipped.
"""
