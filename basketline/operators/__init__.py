"""DataFrame transformations for quotes, facts and index series.

Facts have the columns date, sku_id, category_id, price and sales, and may contain duplicate keys. Operators
assume that any key can be heavily skewed. They aggregate before shuffling, use windows only on partitions
whose size is bounded by the calendar, and delegate other skew handling to ``joins`` and ``ranking``.
"""
