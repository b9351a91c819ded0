"""Per-order features: calendar, logistics, payments, buyers, geography and delay history."""
