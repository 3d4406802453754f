"""Writers of the state table, the window history and the archive.

Every writer is idempotent per epoch: writing an epoch again replaces what
that epoch wrote before, so a replayed micro-batch never doubles its rows.
"""
