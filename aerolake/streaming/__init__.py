"""Decoding and landing of booking events read from a broker topic.

Every decoder accepts a batch or a streaming DataFrame with the broker columns
(``topic, partition, offset, value, timestamp``), so a stream and the same query
run once over the topic as a table give the same rows.
"""
