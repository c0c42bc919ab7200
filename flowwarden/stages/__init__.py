"""The seven pipeline stages, from raw captures to the governance record. Each stage persists its outputs."""
