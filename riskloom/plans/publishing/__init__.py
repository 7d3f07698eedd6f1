"""Table publishing for downstream consumers: views, exports, snapshots and audited updates."""
