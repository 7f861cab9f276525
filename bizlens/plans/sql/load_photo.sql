-- The typed photo table, as its loader converts raw records.
{typed_photo}
