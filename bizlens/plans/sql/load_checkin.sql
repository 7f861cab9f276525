-- The typed checkin table, as its loader converts raw records.
{typed_checkin}
