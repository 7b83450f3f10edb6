"""Ingest fetched records and delivered files into the bronze layer as cleaned offers.

``feed_a`` is an offer aggregator that delivers JSON strings; ``feed_b`` is a public employment
service that delivers nested records. In both, rows that share an ``arrival_id`` are duplicates.
"""
