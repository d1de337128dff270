"""Reports on availability, cancellations, delivery, customers and suppliers.

``gold`` and ``comparisons`` use the warehouse definitions and read cleaned tables, which may contain
duplicate keys. The other modules use the direct track's definitions and read its constrained tables.
"""
