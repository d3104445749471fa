"""Topic monitoring: load, skew, throughput and consumer receipts."""
