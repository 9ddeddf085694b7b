"""Streaming queries that update warehouse tables as new files arrive.

Corrections can arrive days late and must never be dropped, which rules out watermarks. Without
watermarks, a state store would grow into a second copy of the data. Each stream therefore keeps
its state in a keyed warehouse table and applies each micro-batch as an idempotent merge.
Replaying a micro-batch after a restart causes neither data loss nor duplicates.
"""
