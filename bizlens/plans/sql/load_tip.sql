-- The typed tip table, as its loader converts raw records.
{typed_tip}
