"""Sinks: batch-tagged snapshot tables, report tables, metric tables and topics."""
