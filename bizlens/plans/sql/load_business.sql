-- The typed business table, as its loader converts raw records.
{typed_business}
