SELECT user_a AS a, user_b AS b FROM ({friend_edges}) WHERE both_known
