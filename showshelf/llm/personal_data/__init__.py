"""PII detection and redaction with patterns and a skip-chain conditional random field (CRF)."""
