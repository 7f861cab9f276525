-- The typed review table, as its loader converts raw records.
{typed_review}
