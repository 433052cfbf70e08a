"""Structured Streaming jobs that incrementally update tables as exports and invoices arrive.

Rows can arrive months late and must still be counted, so a watermark could never evict their state. The jobs
keep state in published tables rather than on the executors: each micro-batch is aggregated independently, reads
only the affected keys or days, and appends its changes. This also keeps adaptive query execution (AQE) enabled,
which handles skewed keys within a batch and which stateful streaming operators would disable.
"""
