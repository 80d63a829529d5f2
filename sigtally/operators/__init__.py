"""DataFrame operators (DataFrame -> DataFrame): log lines to messages and a
quarantine (``logs``), records to and from the wire (``topic``), traffic
totals (``traffic``), the exact late-row rule (``late``), sinks and repairs
(``sink``), consumer positions (``positions``), exactly-once landing
(``landing``) and filtering without duplicated work (``rows``)."""
