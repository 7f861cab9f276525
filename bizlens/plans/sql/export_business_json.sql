-- Business JSON round trip: equal to the business loader's rows.
{typed_business}
