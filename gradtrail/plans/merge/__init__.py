"""Match imported enrollments one-to-one with CRM enrollments to produce updates, inserts and review notes."""
