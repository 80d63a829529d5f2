"""Operators for preparing training text at scale: filters, near-duplicate
detection, benchmark decontamination, search, archives, sharding, tokens.

Each module holds one operator with its own general interface; ``queries``
applies them to whole tables. Nothing outside this subpackage imports it.
"""
